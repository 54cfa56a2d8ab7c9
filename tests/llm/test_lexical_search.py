"""Ranked search against a plain version on small texts made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from hirelens.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, k=10):
    bags = [(doc, Counter(terms(text))) for doc, text in docs]
    filled, total = sum(bool(b) for _, b in bags), sum(sum(b.values()) for _, b in bags)
    out = []
    for item, text in items:
        scored = []
        for doc, bag in bags:
            score = 0
            for t in set(terms(text)) & bag.keys():
                df = sum(t in b for _, b in bags)
                m = 10 + 90 * sum(bag.values()) * filled // total
                score += math.floor(1000 * math.log((2 * filled + 2) / (2 * df + 1))) * (
                    10**9 * bag[t] // (1000 * bag[t] + 8 * m))
            if score:
                scored.append((-score, doc is None, doc or 0, doc))
        out += [(item, rank + 1, row[3], -row[0]) for rank, row in enumerate(sorted(scored)[:k])]
    return Counter(out)


@pytest.mark.parametrize("block_chars, cells", [(20_000_000, 2_000_000), (200, 7)])
def test_search_matches_plain_version(spark, monkeypatch, block_chars, cells):
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", block_chars)
    monkeypatch.setattr(lexical_search, "CELLS", cells)
    random.seed(4)
    vocabulary = ["the", "The", "of", "a", "café", "x1", "École", "日本", "zebra", "under", "no-one", "it's", "7"] + [
        "".join(random.choices("abc", k=3)) for _ in range(20)]
    texts = [" ".join(random.choices(vocabulary, k=random.randint(1, 40))) for _ in range(150)]
    docs = list(enumerate(texts)) + [(200, None), (201, ""), (202, " .,"), (203, texts[0]), (3, texts[3]), (None, texts[5]),
                                     (204, "the " * 5000)]
    items = [(i, " ".join(random.choices(vocabulary, k=6))) for i in range(12)] + [(20, None), (21, "?"), (22, "unseen"), (23, "THE the")]
    got = lexical_search.search(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item_id int").repartition(3),
        spark.createDataFrame([(*i, 1) for i in items], "item_id int, text string, doc_id int"))
    assert Counter(map(tuple, got.collect())) == plain_search(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0
