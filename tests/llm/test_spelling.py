"""Spelling variants, against a comparison of all words with each other."""

import random
from collections import Counter

import numpy as np

from seriesflow.llm.spelling import spelling_forms, text_words
from seriesflow.llm.word_search import SuffixRanks


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def made_up_words():
    pick = random.Random(3)
    found = ["".join(pick.choice("abcé") for _ in range(pick.randint(4, 9))) for _ in range(400)]
    return found + ["aaaaa", "aaaaaa", "aaaaaaa", "x" * 3000, "x" * 3001, "abababab", "babababa", "ababababa"]


def test_index_finds_every_word_one_character_apart():
    words = sorted(set(made_up_words()))
    index = SuffixRanks(words)
    sizes = np.array([len(w) for w in words])
    for exact in (sizes // 2, np.zeros_like(sizes), sizes):
        query, near = index.near_words(np.arange(len(words)), exact)
        expected = set()
        for a, (word, size) in enumerate(zip(words, exact.tolist())):
            head, tail = word[:len(word) - size], word[len(word) - size:]
            expected |= {(a, b) for b, other in enumerate(words)
                         if other.endswith(tail) and one_apart(head, other[:len(other) - size])}
        assert set(zip(query.tolist(), near.tolist())) == expected


def test_forms_match_a_comparison_of_all_pairs(spark):
    pick = random.Random(4)
    uses = [word for word in set(made_up_words()) for _ in range(pick.choice([1, 2, 3, 4, 7, 9, 20, 50]))]
    pick.shuffle(uses)
    counts = {word: n for word, n in Counter(uses).items() if n >= 3 and len(word) >= 5}
    near = {a: [b for b in counts if one_apart(a, b)] for a in counts}
    forms = {a: min(found, key=lambda b: (-counts[b], b)) for a, found in near.items() if found}
    forms = {a: b for a, b in forms.items() if counts[b] >= 2 * counts[a]}

    def root(word):
        return root(forms[word]) if word in forms else word

    expected = {(a, forms.get(a), root(a), n, len(near[a]), counts.get(forms.get(a))) for a, n in counts.items()}
    rows = spark.createDataFrame([(w, 1) for w in [*uses, None, None, None]], "word string, n int")
    for bucket_words in (60, 50_000):
        assert {tuple(r) for r in spelling_forms(rows, bucket_words=bucket_words).collect()} == expected


def test_words_of_texts(spark, odd_docs, no_docs):
    rows = spark.createDataFrame([(1, "Hello, WÖRLD hello-hello1 tiny\nÉcole"), (2, None), (3, "")], "doc_id long, text string")
    assert sorted(r["word"] for r in text_words(rows).collect()) == ["hello", "hello", "hello", "wÖrld", "École"]
    assert spelling_forms(text_words(odd_docs)).collect() == []
    assert spelling_forms(text_words(no_docs)).collect() == []
