"""seriesflow: classify fixed-length numeric series on Spark, in batch and on streams."""

import sys

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Serialise this package's functions into task closures.

    Python workers then need no installed copy of the package, whatever the
    driver's working directory; on a cluster the same holds for executors.
    """
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
