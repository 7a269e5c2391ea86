"""The corpus pipeline: what each stage keeps and changes, and all stages in a row.

All texts, addresses and card numbers are made up for the tests.
"""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string"
PASSAGE = " ".join(f"question{i}" for i in range(14))


def prose(seed, n=60):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(5000)}" for _ in range(n))


TEXTS = {
    1: prose(1),
    2: prose(1),                                          # a copy
    3: prose(1) + " more",                                # a near copy
    4: prose(4) + " " + PASSAGE.upper() + " " + prose(5),
    5: PASSAGE,                                           # nothing but a benchmark passage
    6: prose(6) + " write to ann@mail.example.org today",
    7: "too short",
    8: "again and again " * 30,
    9: None,
    10: prose(10, 9000),
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", f"host{i % 2}", None if t is None else len(t), "own") for i, t in TEXTS.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("b1", PASSAGE)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture
def docs(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def by_id(frame):
    return {r["doc_id"]: r for r in frame.collect()}


def test_quality_rules_drop_poor_documents_only(spark, docs, data_dir):
    kept = pipeline.drop_poor_documents(spark, docs, data_dir)
    assert kept.columns == docs.columns
    assert {i: r["text"] for i, r in by_id(kept).items()} == {i: t for i, t in TEXTS.items() if i not in (7, 8, 9)}


def test_one_document_of_each_group_stays(spark, docs, data_dir):
    kept = pipeline.drop_near_duplicates(spark, docs.union(docs), data_dir)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [i for i in TEXTS if i not in (2, 3)]


def test_benchmark_passages_are_cut_out(spark, docs, data_dir):
    kept = pipeline.cut_benchmark_passages(spark, docs, data_dir)
    assert kept.columns == docs.columns
    found = by_id(kept)
    assert set(found) == set(TEXTS) - {5}
    assert found[4]["text"].split() == (prose(4) + " " + prose(5)).split()
    assert found[4]["n_chars"] == len(found[4]["text"]) and found[4]["row"] == "own"
    assert all(found[i]["text"] == (TEXTS[i] or "") for i in found if i != 4)


def test_personal_data_is_masked(spark, docs, data_dir):
    masked = pipeline.mask_personal_data(spark, docs, data_dir)
    assert masked.columns == docs.columns
    found = by_id(masked)
    assert found[6]["text"] == prose(6) + " write to <email> today"
    assert found[6]["n_chars"] == len(found[6]["text"])
    assert all(found[i]["text"] == (TEXTS[i] or "") for i in TEXTS if i != 6)


def test_packed_sequences_hold_each_document_once(spark, docs, data_dir):
    pieces = pipeline.pack_sequences(spark, docs, data_dir).collect()
    assert {r["doc_id"] for r in pieces} == set(TEXTS)
    for i in TEXTS:
        end = 0
        for r in sorted((r for r in pieces if r["doc_id"] == i), key=lambda r: r["start"]):
            assert r["start"] == end
            end += r["length"]
        assert end == r["doc_tokens"]


def test_all_stages_in_a_row(spark, data_dir):
    found = pipeline.run(spark, data_dir).collect()
    assert {r["doc_id"] for r in found} == {1, 4, 6, 10}


def test_an_empty_table_passes_every_stage(spark, docs, data_dir):
    empty = docs.limit(0)
    for _, stage in pipeline.STAGES:
        assert stage(spark, empty, data_dir).collect() == []
