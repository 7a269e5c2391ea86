"""Piece ids joined from distinct chunks, against the model run on whole texts."""

import os

import pytest

from seriesflow.llm.pieces import decode_ids, encode_texts, load_model

SPACED = ["", None, " ", "  ", "a", " a", "a ", "a  b   c ", "▁a", "a▁ ▁b▁", "▁", "\n\n", " \n x", "a\x00b", "ﬁ ①", "　x\xa0y",
          "<s> </s> <unk> <0x0A>", "é", "🙂 🙂🙂", "x" * 5000, " " * 300, "日本語" * 400, "a\r\n b\tc"]


@pytest.fixture(scope="module")
def content():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_ids_and_texts_equal_the_whole_text(spark, docs, texts, content):
    model = load_model(content)
    spaced = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(SPACED)], "doc_id long, text string")
    rows = docs.select("doc_id", "text").union(spaced).repartition(3)
    whole = {**dict(enumerate(texts)), **{1000 + i: t for i, t in enumerate(SPACED)}}
    for limits in ((2000, 50), ()):
        found = {r["doc_id"]: r for r in decode_ids(encode_texts(rows, content, *limits), content).collect()}
        assert len(found) == len(whole)
        for key, text in whole.items():
            ids = model.encode(text or "")
            assert found[key]["ids"] == ids
            assert found[key]["text"] == model.decode(ids)


def test_odd_and_missing_rows(spark, odd_docs, no_docs, content):
    assert sorted(len(r["ids"]) > 0 for r in encode_texts(odd_docs, content).collect()) == [False] * 2 + [True] * 6
    assert encode_texts(no_docs, content).collect() == []
    assert decode_ids(spark.createDataFrame([(1, None)], "doc_id long, ids array<int>"), content).first()["text"] == ""
