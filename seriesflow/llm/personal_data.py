"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words move the score.

Four kinds are always reported when their pattern and validator agree
(`email`, `ip`, `card`, `phone`). Further kinds need more evidence: an `iban`
must pass its mod-97 check, and an identity number (`ssn`), which has no
checksum, counts only when a word nearby says what it is. Everything is built
from DataFrame functions; positions are code points, ends are exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.llm.inputs import hex_sha256, keyed_text, read_table

MIN_SCORE = 0.6
CONTEXT_CHARS = 40
NO_SPANS = "cast(array() as array<struct<start: int, rank: int, kind: string, end: int, score: double>>)"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _digit_values(digits: Column) -> Column:
    return F.transform(F.filter(F.split(digits, ""), lambda d: d != ""), lambda d: d.cast("int"))


def passes_luhn(value: Column) -> Column:
    """12 to 19 digits whose Luhn sum, counted from the right, is a multiple of ten."""
    values = F.reverse(_digit_values(_digits(value)))
    doubled = F.transform(values, lambda d, i: F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0)))
    total = F.aggregate(doubled, F.lit(0), lambda acc, d: acc + d)
    return F.length(_digits(value)).between(12, 19) & (total % 10 == 0)


def passes_mod97(value: Column) -> Column:
    """The bank account check: country and check digits moved to the end, letters as 10 to 35, remainder 1."""
    plain = F.regexp_replace(value, " ", "")
    moved = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))
    remainder = F.aggregate(
        F.filter(F.split(moved, ""), lambda c: c != ""), F.lit(0),
        lambda acc, c: F.when(c.rlike("[0-9]"), (acc * 10 + F.ascii(c) - 48) % 97)
        .otherwise((acc * 100 + F.ascii(c) - 55) % 97))
    return F.length(plain).between(15, 34) & (remainder == 1)


def octets_in_range(value: Column) -> Column:
    """All dot-separated parts are at most 255; leading zeros do not count."""
    return F.forall(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike(
        "^([0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


@dataclass(frozen=True)
class Kind:
    """How one kind of span is found. `hint` is a cheap test that must hold for any text with a match."""

    name: str
    pattern: str
    hint: str
    valid: Callable[[Column], Column]
    base_score: float
    context: str
    context_score: float


# Groups are repeated possessively (++): the regex engine then loops instead of nesting a call for each
# repeat, which a long run of digits would turn into a stack overflow. Nothing follows them, so matches are the same.
# \G and the look-behind only skip starts inside a run of local-part characters: a match never begins there.
_LOCAL = "[A-Za-z0-9._%+-]"
BASE_KINDS = (
    Kind("email", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++", "@",
         lambda v: F.lit(True), 0.9, "mail|contact|write", 0.1),
    Kind("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", ".", octets_in_range, 0.7, "ip|host|server|address", 0.2),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "", passes_luhn, 0.8, "card|credit|visa|pay", 0.2),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+",
         lambda v: F.length(_digits(v)).between(9, 15), 0.7, "phone|tel|call|mobile|fax", 0.2),
)
FURTHER_KINDS = (
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", "",
         passes_mod97, 0.8, "iban|account|bank|konto", 0.2),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "-",
         lambda v: ~v.rlike("^(000|666|9)"), 0.3, "ssn|social security|identity", 0.5),
)
KINDS = BASE_KINDS + FURTHER_KINDS


def _spans(text: Column, kind: Kind, order: int) -> Column:
    """Confirmed spans of one kind, leftmost first and not overlapping: structs of start, rank, kind, end, score.

    The text between matches comes from splitting at the same pattern, so the
    lengths of both lists give every match its position.
    """
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), 0)
    gaps = F.split(text, kind.pattern, -1)
    placed = F.aggregate(
        F.arrays_zip(matches.alias("m"), gaps.alias("g")),
        F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<value: string, start: int>>)").alias("out")),
        lambda acc, x: F.when(x["m"].isNull(), acc).otherwise(F.struct(
            (acc["at"] + F.length(x["g"]) + F.length(x["m"])).alias("at"),
            F.concat(acc["out"], F.array(F.struct(x["m"].alias("value"), (acc["at"] + F.length(x["g"])).alias("start"))))
            .alias("out"))),
    )["out"]

    def scored(x: Column) -> Column:
        start, end = x["start"], x["start"] + F.length(x["value"])
        first = F.greatest(start - CONTEXT_CHARS, F.lit(0))
        around = F.concat(F.substring(text, first + 1, start - first), F.lit(" "), F.substring(text, end + 1, F.lit(CONTEXT_CHARS)))
        near = F.lower(around).rlike(rf"\b({kind.context})")
        score = F.lit(kind.base_score) + F.when(near, kind.context_score).otherwise(0.0)
        return F.struct(start.alias("start"), F.lit(order).alias("rank"), F.lit(kind.name).alias("kind"),
                        end.alias("end"), score.alias("score"))

    found = F.filter(F.transform(F.filter(placed, lambda x: kind.valid(x["value"])), scored),
                     lambda x: x["score"] >= MIN_SCORE)
    possible = F.contains(text, F.lit(kind.hint)) & text.rlike(kind.pattern) if kind.hint else text.rlike(kind.pattern)
    return F.when(possible, found).otherwise(F.expr(NO_SPANS))


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`doc_id`, `text` and `found`: all spans in order of start, then kind.

    Null and empty texts have none. Spans of different kinds may overlap.
    """
    rows = keyed_text(docs, key, text)
    each = [_spans(F.col("text"), kind, i).alias(kind.name) for i, kind in enumerate(KINDS)]
    split = rows.select("doc_id", "text", *each)
    return split.select("doc_id", "text", F.sort_array(F.concat(*[F.col(k.name) for k in KINDS])).alias("found"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def _count(spans: Column, name: str) -> Column:
    return F.size(F.filter(spans, lambda x: x["kind"] == name)).cast("long")


def summarise_spans(found: DataFrame) -> DataFrame:
    """Counts of the base kinds, the digest of their spans, and all spans as text."""
    spans = F.col("found")
    counts = [_count(spans, kind.name).alias(f"n_{kind.name}") for kind in BASE_KINDS]
    base = F.filter(spans, lambda x: x["rank"] < len(BASE_KINDS))
    return found.select("doc_id", *counts, hex_sha256(_joined(base)).alias("base_sha256"), _joined(spans).alias("spans"))


def masked_text(text: Column, spans: Column) -> Column:
    """The text with each found span replaced by its kind in angle brackets; overlapping spans share one mask."""
    done = F.aggregate(
        spans,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda acc, x: F.struct(
            F.greatest(acc["at"], x["end"]).alias("at"),
            F.when(x["start"] < acc["at"], acc["out"]).otherwise(F.concat(
                acc["out"], F.substring(text, acc["at"] + 1, x["start"] - acc["at"]), F.lit("<"), x["kind"], F.lit(">")))
            .alias("out")))
    return F.when(F.size(spans) == 0, text).otherwise(
        F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every text of `documents`."""
    return summarise_spans(find_personal_data(read_table(spark, data_dir, "documents")))
