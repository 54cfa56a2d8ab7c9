"""Spelling variants against all pairs of a small vocabulary made up for the tests."""

import random

import pytest

from hirelens.llm import spelling


def near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(words, factor):
    form = {}
    for word, n in words.items():
        best = min(((-words[o], o) for o in words if near(word, o)), default=None)
        form[word] = best[1] if best and -best[0] >= factor * n else None
    out = {}
    for word, n in words.items():
        root = word
        while form[root]:
            root = form[root]
        out[word] = (n, sum(near(word, o) for o in words), form[word], words.get(form[word]), root)
    return out


def edited(word):
    i, c = random.randrange(len(word) + 1), random.choice("abé")
    return random.choice([word[:i] + c + word[i:], word[:i] + word[i + 1:], word[:i] + c + word[i + 1:]])


@pytest.mark.parametrize("share", [0.02, 0.3, 10.0])
def test_variants_match_all_pairs(spark, share):
    random.seed(2)
    words = {"": 5, "a": 1, "aa": 70, "b" * 300: 1, "b" * 301: 40, "abcdefgh" * 30: 3}
    for _ in range(60):
        word = "".join(random.choices("abcdé", k=random.randint(1, 30)))
        for _ in range(6):
            words.setdefault(word, random.choice([1, 2, 10, 20, 150, 3000, 40000]))
            word = edited(word)
    rows = [(w, n, "x") for w, n in words.items()] + [(None, 3, "x"), ("nothing", None, "x")]
    got = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n long, form string"), share=share)
    assert {r.word: tuple(r)[1:2] + (r.n_near, r.form, r.form_n, r.root) for r in got.collect()} == plain_variants(words, 10)


def test_word_counts(spark):
    texts = ["Straßen strassen, STRASSEN strass\u00e9n strasse\u0301n", "Élaborer élaborer", "short", None, "", "x" * 9, "strassen1strassen"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.word: r.n for r in spelling.word_counts(docs).collect()} == {
        "straßen": 1, "strassen": 4, "strass\u00e9n": 1, "strasse": 1, "Élaborer": 1, "élaborer": 1, "x" * 9: 1}


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
