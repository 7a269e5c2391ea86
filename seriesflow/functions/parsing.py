"""Column expressions that turn raw text into numbers.

Everything here is a plain Spark SQL expression, so parsing runs inside the
JVM next to the scan and never ships rows to Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

SERIES_WIDTH = 96

# A decimal number as written in the series files: optional sign, digits with
# an optional fraction (or a bare fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Spellings of not-a-number and infinity that a cast to double accepts.
SPECIAL_PATTERN = r"^(?i)[+-]?(nan|inf|infinity)$"
# Field padding that is ignored: space, tab and carriage return.
PADDING_CLASS = "[ \\t\\r]"

# Rejection reasons, in the order they are checked.
REASON_EMPTY = "empty"
REASON_WIDTH = "width"
REASON_NUMBER = "number"
REASON_NON_FINITE = "non_finite"


PADDING_CHARS = " \t\r"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` computed once for each row however often `use` mentions it."""
    return F.transform(F.array(value), use)[0]


def trim_padding(col: Column) -> Column:
    """Strip spaces, tabs and carriage returns from both ends."""
    return F.btrim(col, F.lit(PADDING_CHARS))


def split_fields(col: Column, sep: str = ",") -> Column:
    """Split trimmed text on `sep`, dropping padding around every field.

    Trailing empty fields are kept, so a trailing separator adds a field.
    """
    return F.split(trim_padding(col), f"{PADDING_CLASS}*{sep}{PADDING_CLASS}*", -1)


def is_number_token(token: Column) -> Column:
    """True for a decimal number or a NaN/infinity spelling."""
    return token.rlike(DECIMAL_PATTERN) | token.rlike(SPECIAL_PATTERN)


def is_decimal_token(token: Column) -> Column:
    return token.rlike(DECIMAL_PATTERN)


def strict_double(token: Column) -> Column:
    """Cast a decimal token to double; anything else becomes null."""
    return F.when(is_number_token(token), token.try_cast("double"))


def is_finite(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))


def finite_array(values: Column) -> Column:
    """True when no element is NaN or infinite, for an array without nulls.

    Uses only array_max/array_min (NaN sorts above every number), so it stays
    inside generated code.
    """
    top, bottom = F.array_max(values), F.array_min(values)
    return ~F.isnan(top) & (top != F.lit(float("inf"))) & (bottom != F.lit(float("-inf")))


def all_finite(values: Column) -> Column:
    """True when every element is a non-null finite number; an empty array passes."""
    return F.forall(values, lambda v: is_finite(v))


_DECIMAL_BODY = DECIMAL_PATTERN.strip("^$")
_NUMBER_BODY = f"(?:{_DECIMAL_BODY}|(?i:[+-]?(?:nan|inf|infinity)))"


def separated(token_body: str, sep: str = ",") -> str:
    """Regex for a whole text of `token_body` items separated by `sep` (with padding)."""
    return f"^{token_body}(?:{PADDING_CLASS}*{sep}{PADDING_CLASS}*{token_body})*$"


# A whole line of number fields, checked with one regex instead of one per field.
ALL_NUMBER_LINE = separated(_NUMBER_BODY)
# Lines made only of digits, signs, points, exponents, commas and padding. For
# them "every field is a decimal number" is the same as "every field casts".
PLAIN_NUMBERS_LINE = r"^[-+0-9.eE, \t\r]*$"


def parse_labeled_line(value: Column, width: int = SERIES_WIDTH) -> Column:
    """Parse `label,v1,...,v<width>` into a struct.

    Fields: ``reason`` (null when the line is valid, else the first failing
    check among empty, width, number and non_finite), ``label`` and
    ``features`` (both null unless the line is valid).

    A plain line costs a character-class check, a literal split and one
    array cast, each done once; only lines with other characters (NaN
    spellings, headers, junk) take the full per-field pattern. The cast
    ignores padding around each field.
    """
    def checked(trimmed: Column, fields: Column, numbers: Column) -> Column:
        all_cast = F.sort_array(numbers)[0].isNotNull()  # nulls sort first
        numeric = F.when(trimmed.rlike(PLAIN_NUMBERS_LINE), all_cast).otherwise(trimmed.rlike(ALL_NUMBER_LINE))
        reason = (
            F.when(trimmed.isNull() | (trimmed == ""), F.lit(REASON_EMPTY))
            .when(F.size(fields) != width + 1, F.lit(REASON_WIDTH))
            .when(~numeric, F.lit(REASON_NUMBER))
            .when(~finite_array(numbers), F.lit(REASON_NON_FINITE))
        )
        return once(reason, lambda reason: F.struct(
            reason.alias("reason"),
            F.when(reason.isNull(), numbers[0]).alias("label"),
            F.when(reason.isNull(), F.slice(numbers, 2, width)).alias("features"),
        ))

    return once(trim_padding(value), lambda trimmed: once(F.split(trimmed, ",", -1), lambda fields: once(
        fields.try_cast("array<double>"), lambda numbers: checked(trimmed, fields, numbers))))


def split_tokens(text: Column) -> Column:
    """Non-empty tokens of `text` separated by runs of white space."""
    return F.array_remove(F.split(text, r"\s+", -1), "")


def decode_utf8(body: Column) -> Column:
    """Bytes as UTF-8 text, or null when they are not valid UTF-8."""
    return F.try_validate_utf8(body.cast("string"))


def unit_hash(seed, key: Column) -> Column:
    """Portable hash of ``'<seed>:<key>'`` as a BIGINT in [0, 2^32).

    The first 8 hex digits of the MD5 digest, so any engine with MD5 can
    reproduce splits, folds and draws made with it.
    """
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def unit_interval(seed, key: Column) -> Column:
    """`unit_hash` scaled into [0, 1)."""
    return unit_hash(seed, key) / F.lit(float(2**32))


def remap_label(label: Column) -> Column:
    """Map label -1 to 0 and keep every other value."""
    return F.when(label == -1.0, F.lit(0.0)).otherwise(label)


def label_text(label: Column) -> Column:
    """A label's text form, as a string indexer sees it ('1.0', '0.0')."""
    return label.cast("string")


def squared_distance(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v)


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def report_rejects(parsed: DataFrame, ok: Column, report: Observation | None) -> DataFrame:
    """`parsed`, counting its rows (`read`) and those that are not `ok` (`rejected`) into `report` as they pass.

    The counts come with the job that computes the rows; no second pass is made.
    """
    if report is None:
        return parsed
    return parsed.observe(report, F.count("*").alias("read"), F.count_if(~F.coalesce(ok, F.lit(False))).alias("rejected"))
