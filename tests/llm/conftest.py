"""Made-up documents for the tests: random words with copies, near copies, shared passages and odd rows."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, kept boolean, text_id int"


@pytest.fixture(scope="session")
def texts():
    pick = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["Über", "naïve", "日本語", "THE", "the", "a,b", "x."]

    def prose(n):
        return "".join(pick.choice(words) + pick.choice([" ", " ", " ", "\n", "  ", "\t"]) for _ in range(n))

    passage, loop = prose(45), "again and again " * 30
    found = [None, "", " \n\t ", "one", "one two three", "one two three", "日本語", loop, loop + "x", prose(6000)]
    for i in range(60):
        text = prose(pick.randint(5, 150))
        found.append(text)
        if i % 5 == 0:
            found += [text, text + " tail", text.upper()]
        if i % 7 == 0:
            found.append(prose(20) + passage + prose(20) + passage[: len(passage) // 2])
    pick.shuffle(found)
    return found


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with ids from 0, and extra columns whose names the operators use themselves."""
    rows = [(i, t, None, f"host{i % 4}" if i % 9 else None, None if t is None else len(t), "r", None, 1)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null and repeated ids, repeated rows, and an id with two texts."""
    text = " ".join(f"v{i}" for i in range(60))
    other = " ".join(f"u{i}" for i in range(60))
    rows = [(None, text), (None, None), (1, text), (1, text), (1, other), (2, other), (3, None), (None, "lone words here")]
    return spark.createDataFrame([(i, t, "en", None, 1, None, None, None) for i, t in rows], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
