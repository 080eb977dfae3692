"""Spelling variants against all pairs of a small made-up vocabulary."""

import random

import pytest

from rentscope.llm import spelling


def one_error(a, b):
    short, long = sorted((a, b), key=len)
    if len(long) - len(short) > 1 or a == b:
        return False
    at = next((i for i, pair in enumerate(zip(short, long)) if pair[0] != pair[1]), len(short))
    return long[at + 1 :] == (short[at:] if len(long) > len(short) else short[at + 1 :])


def expected(counts, dominance=2):
    near = {word: [other for other in counts if one_error(word, other)] for word in counts}
    best = {word: min(found, key=lambda other: (-counts[other], other)) for word, found in near.items() if found}
    form = {word: other if counts[other] >= dominance * counts[word] else None for word, other in best.items()}

    def root(word):
        return root(form[word]) if form.get(word) else word

    return {word: (form.get(word), root(word), n, len(near[word]), counts.get(form.get(word))) for word, n in counts.items()}


@pytest.fixture
def counts():
    random.seed(4)
    words = {"".join(random.choices("abcé", k=random.randint(5, 8))) for _ in range(400)}
    words |= {"aaaaa", "aaaaaa", "aaaaab", "baaaaa", "z" * 300, "z" * 301, "ab\x00cd", "ab\ncd", "alone"}
    return {word: random.choice([3, 5, 11, 30, 90]) for word in sorted(words)}


@pytest.mark.parametrize("block_words", [20_000, 4])
def test_forms_match_all_pairs(spark, counts, monkeypatch, block_words):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block_words)  # small blocks cut the common halves up
    rows = [(word, n, "x") for word, n in counts.items()] + [(None, 5, "x")]
    got = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n bigint, form string"))
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got.collect()} == expected(counts)


def test_counts_words_of_all_texts(spark):
    rows = [(1, "Étage étage ÉTAGE house-House"), (2, None), (3, ""), (4, "house étage tiny tiny tiny")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    counts = spelling.count_words(docs)
    assert {tuple(r) for r in spelling.vocabulary(counts, 5, 1).collect()} == {("Étage", 2), ("étage", 2), ("house", 3)}
    assert {tuple(r) for r in spelling.vocabulary(counts, 5, 3).collect()} == {("house", 3)}


def test_empty_vocabulary(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n bigint")).isEmpty()
