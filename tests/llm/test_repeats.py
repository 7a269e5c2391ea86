"""Removal of repeated bytes and words, against a search that remembers every window."""

import hashlib
import re

import pytest

from seriesflow.llm.byte_repeats import remove_repeated_bytes
from seriesflow.llm.word_repeats import remove_repeated_passages


def plain_removal(sequences, window):
    """For each sequence, in order, which symbols a window that started earlier covers."""
    seen, marks = set(), []
    for symbols in sequences:
        gone = [False] * len(symbols)
        for at in range(len(symbols) - window + 1):
            part = symbols[at:at + window]
            if part in seen:
                gone[at:at + window] = [True] * window
            seen.add(part)
        marks.append(gone)
    return marks


# One chunk, and several chunks in which many passages count as frequent.
LIMITS = [{}, {"chunk_chars": 20_000, "often": 3}]


@pytest.mark.parametrize("limits", LIMITS)
def test_bytes_match_plain_search(docs, texts, limits):
    encoded = [(t or "").encode() for t in texts]
    found = {r["doc_id"]: r for r in remove_repeated_bytes(docs, **limits).collect()}
    assert len(found) == len(texts)
    for i, (data, gone) in enumerate(zip(encoded, plain_removal(encoded, 100))):
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (j and gone[j - 1]) for j, g in enumerate(gone))
        assert (found[i]["n_bytes"], found[i]["n_removed"], found[i]["n_spans"]) == (len(data), sum(gone), spans)
        assert bytes(found[i]["kept"]) == kept
        assert found[i]["kept_sha256"] == hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("limits", LIMITS)
def test_words_match_plain_search(docs, texts, limits):
    words = [tuple(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]
    found = {r["doc_id"]: r for r in remove_repeated_passages(docs, **limits).collect()}
    assert len(found) == len(texts)
    for i, (own, gone) in enumerate(zip(words, plain_removal(words, 20))):
        kept = " ".join(w for w, g in zip(own, gone) if not g)
        assert (found[i]["n_words"], found[i]["n_removed"], found[i]["kept"]) == (len(own), sum(gone), kept)
        assert found[i]["kept_sha256"] == hashlib.sha256(kept.encode()).hexdigest()


def test_odd_and_missing_rows(odd_docs, no_docs):
    for remove in (remove_repeated_bytes, remove_repeated_passages):
        rows = remove(odd_docs).collect()
        assert len(rows) == 8
        # Each of the two texts stays whole once.
        assert sum(r["n_removed"] == 0 and len(r["kept"]) > 100 for r in rows) == 2
        assert remove(no_docs).collect() == []
