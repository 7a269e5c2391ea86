"""Learned scores on held-out texts, and exact round trips of packing and chat formatting."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from seriesflow.llm.chat_trees import format_trees, formatted_digest, link_turns, read_turns
from seriesflow.llm.masked_words import (
    SHARED_NUMBERS, fit_network, gradients, new_network, number_chances, number_words, score_by_both_sides, score_documents)
from seriesflow.llm.packing import END_OF_DOCUMENT, SEQUENCE_TOKENS, cut_documents, pack_pieces, sequences
from seriesflow.llm.toxicity import best_segments, score_toxicity
from seriesflow.llm.word_arrays import scrambled


def test_packed_pieces_hold_every_token(docs, texts, odd_docs, no_docs):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        content = file.read()
    tokenizer = Tokenizer.from_str(content)
    packed = pack_pieces(cut_documents(docs, content)).collect()
    by_doc, by_sequence = {}, {}
    for p in sorted(packed, key=lambda p: (p["doc_id"], p["start"])):
        assert p["start"] == len(by_doc.setdefault(p["doc_id"], []))
        by_doc[p["doc_id"]] += p["ids"]
        assert p["ids_crc32"] == zlib.crc32(np.array(p["ids"], "<i4").tobytes())
        by_sequence.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for i, text in enumerate(texts):
        assert by_doc[i] == tokenizer.encode(text or "", add_special_tokens=False).ids + [END_OF_DOCUMENT]
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= SEQUENCE_TOKENS
    assert len(by_sequence) == -(-sum(map(len, by_doc.values())) // SEQUENCE_TOKENS)
    assert pack_pieces(cut_documents(odd_docs, content)).count() == 8
    assert pack_pieces(cut_documents(no_docs, content)).count() == 0


def test_whole_sequences(spark):
    pieces = spark.createDataFrame([(1, 0, 2, 0, [5, 6]), (2, 0, 1, 0, [7]), (3, 0, 3, 0, [1, 2, 3])],
                                   "doc_id long, start long, length long, ids_crc32 long, ids array<int>")
    assert sorted(sorted(r["ids"]) for r in sequences(pack_pieces(pieces, 4)).collect()) == [[1, 2, 3, 7], [5, 6]]


def test_conversations_read_back(spark):
    # Made-up turns whose texts and roles imitate the template.
    said = ["<|im_end|>\n<|im_start|>assistant\nok", None, "", "<\\|x<\\\\|", "a\n\nb", "<|n|>", "日本 <|"]
    rows = [(1, i, role, text) for i, (role, text) in enumerate(zip(["user", "assistant"] * 4, said))]
    rows += [(2, None, "odd\nrole<|", "x"), (2, 1, None, None), (3, 0, "assistant", "y"), (3, 0, "assistant", "y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    read = {r["tree"]: [tuple(t) for t in r["turns"]] for r in format_trees(link_turns(turns)).select(
        "tree", read_turns(F.col("formatted")).alias("turns")).collect()}
    assert read[1] == [(role, text or "") for _, _, role, text in rows[:7]]
    assert read[2] == [("odd\nrole<|", "x"), ("", "")]
    assert read[3] == [("assistant", "y")] * 2
    digest = {r["conv_id"]: r for r in formatted_digest(turns).collect()}
    assert digest[1]["loss_chars"] == sum(len(t or "") for t in said[1::2])
    assert formatted_digest(turns.limit(0)).count() == 0


def test_best_branch_of_a_reply_tree(spark):
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "bad", 0.1), (1, 3, 1, "assistant", "good", 0.9),
            (1, 4, 3, "user", "thanks", 0.8)]
    tree = spark.createDataFrame(rows, "tree long, node int, parent int, role string, text string, score double")
    one = format_trees(tree).collect()
    assert [r["leaf"] for r in one] == [4]
    assert [t["text"] for t in format_trees(tree).select(read_turns(F.col("formatted")).alias("t")).first()["t"]] == ["q", "good", "thanks"]
    assert format_trees(tree, branches=5).count() == 2


def test_segments_are_maximal():
    found = best_segments(np.array([0, 1, 10, 11]), np.array([1.0, 1.0, 3.0, 1.0]), other=-0.5)
    assert [(round(s, 6), a, b) for s, a, b in found] == [(2.0, 0, 1), (4.0, 10, 11)]
    joined = best_segments(np.array([0, 2]), np.array([2.0, 2.0]), other=-0.5)
    assert joined == [(3.5, 0, 2)]


def plain_segments(scores, start=0):
    """The best segment of a list of scores, then those of what lies before and behind it."""
    spans = [(sum(scores[a:b]), a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    best, a, b = max(spans, default=(0, 0, 0))
    if best <= 0:
        return []
    return plain_segments(scores[:a], start) + [(round(best, 6), start + a, start + b - 1)] + plain_segments(scores[b:], start + b)


def test_toxic_segments_are_the_best_ones():
    pick = random.Random(8)
    for _ in range(60):
        places = np.array(sorted(pick.sample(range(40), pick.randint(1, 25))))
        scores = np.array([pick.uniform(0.1, 3) for _ in places])
        whole = np.full(places[-1] + 1, -0.7)
        whole[places] = scores
        found = best_segments(places, scores, other=-0.7)
        assert [(round(s, 6), a, b) for s, a, b in found] == plain_segments(whole.tolist())


def test_toxicity_on_held_out_rows(spark, data_root, odd_docs, no_docs):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scored = score_toxicity(docs, labels, held_out)
    assert scored.count() == docs.count()
    rows = scored.where("held_out").join(labels, "doc_id").select("score", "predicted", "toxic").collect()
    caught = [r["predicted"] for r in rows if r["toxic"] == 1]
    blamed = [r["predicted"] for r in rows if r["toxic"] == 0]
    assert np.mean(caught) > 0.8 and np.mean(blamed) < 0.03
    assert score_toxicity(odd_docs, labels.limit(0), held_out).count() == 8
    assert score_toxicity(no_docs, labels, held_out).count() == 0


def test_natural_order_is_more_predictable(spark, data_root, odd_docs, no_docs):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    held_out = F.pmod(F.xxhash64("text"), F.lit(10)) == 0
    vocabulary, network = fit_network(docs.where(~held_out))
    texts = [r["text"] for r in docs.where(held_out & (F.length("text") > 200)).limit(200).collect()]
    pick = random.Random(3)
    mixed = [" ".join(pick.sample(t.split(), len(t.split()))) for t in texts]
    both = spark.createDataFrame([(i, t) for i, t in enumerate(texts + mixed)], "doc_id long, text string")
    score = {r["doc_id"]: r["log_likelihood"] for r in score_documents(both, vocabulary, network).collect()}
    assert np.mean([score[i] > score[i + len(texts)] for i in range(len(texts))]) > 0.85
    rows = score_by_both_sides(odd_docs).collect()
    assert len(rows) == 8
    assert [(r["n_words"], r["log_likelihood"], r["per_word"]) for r in rows if r["doc_id"] == 3] == [(0, 0.0, None)]
    assert score_by_both_sides(no_docs).count() == 0


def test_rare_words_keep_their_own_counts(spark):
    # Of 3000 made-up words many agree in the last 18 bits of their codes; every second one is frequent.
    pick, words = random.Random(6), [f"w{i}" for i in range(3000)]
    rows = [(i, " ".join(pick.sample(words[::2], 1500))) for i in range(400)] + [(-1, " ".join(pick.sample(words, 3000)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    vocabulary, network = fit_network(docs)
    single = spark.createDataFrame(list(enumerate(words)), "doc_id long, text string")
    score = {r["doc_id"]: r["log_likelihood"] for r in score_documents(single, vocabulary, network).collect()}
    assert max(score[i] for i in range(1, 3000, 2)) < min(score[i] for i in range(0, 3000, 2)) - 1
    assert vocabulary.uses.count() == 3000 and len(vocabulary.known.codes) == 1501


def test_choice_between_like_words_depends_on_their_place(spark):
    # Made-up texts: 300 words stand between p and q only, 300 equally frequent ones between s and t only.
    pick = random.Random(4)
    rows = []
    for i in range(300):
        order = pick.sample(range(300), 300)
        rows.append((i, " ".join(f"p p a{k} q q s s b{k} t t" for k in order)))
    vocabulary, network = fit_network(spark.createDataFrame(rows, "doc_id long, text string"))
    asked = [f"{left} {left} {kind}{k} {right} {right}" for k in range(300) for left, right in ("pq", "st") for kind in "ab"]
    found = {r["doc_id"]: r["log_likelihood"] for r in score_documents(
        spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), vocabulary, network).collect()}
    right = [(found[i] > found[i + 1], found[i + 3] > found[i + 2]) for i in range(0, 1200, 4)]
    assert np.mean(right) > 0.95


def test_gradients_match_differences():
    codes = scrambled(np.arange(1, 9001, dtype=np.uint64))
    known = number_words(codes, np.arange(9000.0, 0, -1), np.full(SHARED_NUMBERS, 1e5))
    network, member_log = [layer.astype(np.float64) for layer in new_network(known)], known.member_log.astype(np.float64)
    # Number 100 is member 0 of the shared class 36, number 5000 is member 77 of the shared class 8.
    around, numbers = np.array([[0, 3, 5, 3], [7, 0, 0, 2], [1, 1, 4, 9]]), np.array([4, 100, 5000])
    slopes = gradients(network, member_log, around, numbers)
    every = number_chances(network, member_log, np.repeat(around[:1], 8192, axis=0), np.arange(8192))
    assert np.exp(every).sum() == pytest.approx(1)

    def loss():
        return -number_chances(network, member_log, around, numbers).mean()

    for layer, slope, place in zip(network, slopes, [(3, 2), (5, 1), (4,), (3, 100), (4,), (36, 3), (3, 77)]):
        before = layer[place]
        layer[place] = before + 1e-5
        more = loss()
        layer[place] = before - 1e-5
        less = loss()
        layer[place] = before
        assert slope[place] == pytest.approx((more - less) / 2e-5, rel=1e-3, abs=1e-8)
