"""Quality rules, personal data and benchmark passages, against plain Python."""

import hashlib
import re
from collections import Counter

from seriesflow.llm.decontamination import search_benchmark
from seriesflow.llm.host_rules import judge_documents
from seriesflow.llm.personal_data import find_personal_data, masked_text, summarise_spans

BLANK = r"[^\x20\x09-\x0D]+"


def rule_figures(text):
    text = text or ""
    words = re.findall(BLANK, text)
    lines = [line for line in text.split("\n") if re.search(BLANK, line)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    count = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_rules_match_plain_figures(docs, texts):
    found = {r["doc_id"]: r for r in judge_documents(docs).collect()}
    for i, text in enumerate(texts):
        figures = rule_figures(text)
        assert tuple(found[i])[1:6] == figures
        assert found[i]["base_failed"] == (figures[0] < 10 or 100 * figures[4] > 20 * figures[0])


def test_bad_hosts_are_rejected_whole(spark):
    good = " ".join(f"w{i}" for i in range(30))
    rows = [(h * 1000 + i, "x" if h == 0 and i else good, f"h{h}") for h in range(5) for i in range(200)]
    found = {r["doc_id"]: r for r in judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not found[0]["base_failed"] and not found[0]["kept"]
    assert all(r["kept"] for i, r in found.items() if i >= 1000)


def test_symbols_fail_documents_and_their_host(spark):
    # Made-up debris: 30 words with 3 symbols are accepted, with 4 they are not.
    good = " ".join(f"w{i}" for i in range(30))
    rows = [(h * 1000 + i, good + ("|#$%" if h == 0 and i else "|#$"), f"h{h}") for h in range(5) for i in range(200)]
    found = {r["doc_id"]: r for r in judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not any(r["base_failed"] for r in found.values())
    assert not any(r["kept"] for i, r in found.items() if i < 1000)
    assert all(r["kept"] for i, r in found.items() if i >= 1000)


# Made-up personal data, some of it deliberately wrong.
PERSONAL = [
    None, "", "write to ann.lee+x@mail.example.org, or bob@localhost and c@d.e.", "日本 10.0.0.1 and 10.0.0.256 1.2.3.4.5 01.002.3.4",
    "card 4111 1111 1111 1111, not 4111 1111 1111 1112; 4111-1111-1111-1111 5", "call +44 (0)20 7946-0958 or +12 3 or +1.202.555.0143",
    "IBAN GB82 WEST 1234 5698 7654 32, not GB83 WEST 1234 5698 7654 32", "ssn 123-45-6789 but order 123-45-6780 ok" + " " * 50,
    "a@b.c@d.e x@@y.z ..@a.b", "+4111111111111111 1.1.1.1@x.y", "0" * 3000 + " a" * 3000,
]


def digits(value):
    return re.sub("[^0-9]", "", value)


def luhn(value):
    return 12 <= len(digits(value)) <= 19 and sum(
        int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits(value)))) % 10 == 0


CHECKS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", luhn),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15),
]


def test_spans_match_plain_search(spark):
    docs = spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in summarise_spans(find_personal_data(docs)).collect()}
    for i, text in enumerate(PERSONAL):
        spans = sorted((m.start(), rank, name, m.end()) for rank, (name, pattern, valid) in enumerate(CHECKS)
                       for m in re.finditer(pattern, text or "") if valid(m.group()))
        joined = ",".join(f"{name}:{a}:{b}" for a, _, name, b in spans)
        own = ",".join(s for s in found[i]["spans"].split(",") if s.split(":")[0] not in ("iban", "ssn"))
        assert own == joined
        assert found[i]["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest()
        assert [found[i][f"n_{name}"] for name, _, _ in CHECKS] == [sum(s[2] == name for s in spans) for name, _, _ in CHECKS]
    assert found[6]["spans"].count("iban") == 1 and "ssn:4:15" in found[7]["spans"]


def test_masking(spark):
    docs = spark.createDataFrame([(1, "é a@b.cd, 10.0.0.1!")], "doc_id long, text string")
    found = find_personal_data(docs)
    assert found.select(masked_text(found["text"], found["found"])).first()[0] == "é <email>, <ip>!"


def test_benchmark_passages_match_plain_search(spark, docs, texts):
    def cut(text):
        folded = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)

    long = [t for t in texts if t and len(t) > 300]
    items = {"a": long[0][50:250], "b": long[1][:200].upper(), "c": "One-two!", "d": "", "e": None, "f": "nothing like it",
             "g": "again " * 12, "h": "日本語", "i": long[0][50:250]}
    table = spark.createDataFrame(list(items.items()), "item_id string, text string")
    found = {r["doc_id"]: r for r in search_benchmark(docs, table, cleaned=True).collect()}
    windows = {k: {tuple(w[i:i + 10]) for i in range(max(len(w) - 9, 1))} for k, w in ((k, cut(t)) for k, t in items.items()) if w}
    for i, text in enumerate(texts):
        words, hit, seen = cut(text), set(), set()
        for name, parts in windows.items():
            for part in parts:
                for at in range(len(words) - len(part) + 1):
                    if tuple(words[at:at + len(part)]) == part:
                        hit.update(range(at, at + len(part)))
                        seen.add(name)
        spans = found[i]["spans"]
        assert {w for a, b in zip(spans[::2], spans[1::2]) for w in range(a, b)} == hit
        assert (set(found[i]["items"]), found[i]["n_words"]) == (seen, len(words))
        assert cut(found[i]["text"]) == [w for k, w in enumerate(words) if k not in hit]


def test_odd_and_missing_rows(spark, odd_docs, no_docs):
    table = spark.createDataFrame([("a", "v1 v2 v3")], "item_id string, text string")
    for run in (judge_documents, find_personal_data, lambda d: search_benchmark(d, table), lambda d: search_benchmark(d, table.limit(0))):
        assert run(odd_docs).count() == 8
        assert run(no_docs).count() == 0
