"""Rank documents for query texts by scanning the documents themselves, without an index of them.

The terms of all query items form one Aho-Corasick automaton. Each term is guarded by a
boundary on both sides, so it only matches whole terms, and its output leads to the items that
hold it. One scan counts how many documents hold each term, and a second one scores documents. Each task
keeps its best documents per item, so little is shuffled.

Items are taken in blocks of bounded text size, each with its own automaton and scans.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.llm.shingles import in_chunks

BLOCK_CHARS = 20_000_000
CELLS = 2_000_000
# Terms are runs of ASCII letters, digits and anything beyond ASCII; A-Z count as a-z.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def _folded(text: str) -> bytes:
    return text.encode("utf-8", "surrogatepass").translate(FOLD)


class TermScanner:
    """Finds the query terms in many texts at once."""

    def __init__(self, terms: list[bytes]):
        self._automaton = ahocorasick.Automaton()
        for number, term in enumerate(terms):
            self._automaton.add_word(f" {term.decode('latin-1')} ", number)
        self._automaton.make_automaton()

    def scan(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Number of terms of each text; text, query term and number of occurrences of each match."""
        data = [_folded(t) for t in texts]
        ends = np.cumsum([len(d) + 1 for d in data])
        joined = b" " + b" ".join(data) + b" "
        inside = np.frombuffer(joined, np.uint8) != 32
        starts = np.flatnonzero(inside[1:] & ~inside[:-1])
        n = np.bincount(np.searchsorted(ends, starts, side="right"), minlength=len(texts))
        hits = np.fromiter(chain.from_iterable(self._automaton.iter(joined.decode("latin-1"))), np.int64).reshape(-1, 2)
        # A match ends on the boundary after its term.
        owner = np.searchsorted(ends, hits[:, 0] - 2, side="right")
        width = max(1, len(self._automaton))
        key, times = np.unique(owner * width + hits[:, 1], return_counts=True)
        return n, key // width, key % width, times


def _statistics(shared):
    """Documents that hold each term; under -1 the documents with any term, under -2 all their terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = pickle.loads(shared.value)["terms"]
        scanner, held, filled, total = TermScanner(terms), np.zeros(len(terms), np.int64), 0, 0
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for i, j in in_chunks(texts):
                n, _, term, _ = scanner.scan(texts[i:j])
                held += np.bincount(term, minlength=len(terms))
                filled, total = filled + int((n > 0).sum()), total + int(n.sum())
        seen = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([seen, [-1, -2]])),
                                          pa.array(np.concatenate([held[seen], [filled, total]]))], names=["term", "n"])
    return run


def _best(rows: np.ndarray, k: int) -> np.ndarray:
    """The k best (item, score, doc, missing id) rows of each item; equal scores by doc, a missing one last."""
    rows = rows[np.lexsort((rows[:, 2], rows[:, 3], -rows[:, 1], rows[:, 0]))]
    return rows[np.arange(len(rows)) - np.searchsorted(rows[:, 0], rows[:, 0]) < k]


def _scores(shared, weight: np.ndarray, filled: int, total: int, k: int):
    """The k best documents of each item in one partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query = pickle.loads(shared.value)
        scanner, items, start = TermScanner(query["terms"]), query["items"], query["start"]
        n_items, best = query["n_items"], np.zeros((0, 4), np.int64)
        floor = np.ones(n_items, np.int64)  # the score that an item's next document must reach
        for batch in batches:
            texts, ids = [t or "" for t in batch.column("text").to_pylist()], batch.column("doc_id")
            docs, missing = ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False)
            for i, j in in_chunks(texts):
                n, owner, term, times = scanner.scan(texts[i:j])
                m = 10 + 90 * n * filled // max(total, 1)
                value = weight[term] * (10**9 * times // (1000 * times + 8 * m[owner]))
                step = max(1, CELLS // n_items)
                for low in range(0, j - i, step):
                    a, b = np.searchsorted(owner, [low, low + step])
                    fan = start[term[a:b] + 1] - start[term[a:b]]
                    place = np.repeat(start[term[a:b]] - np.cumsum(fan) + fan, fan) + np.arange(fan.sum())
                    scores = np.zeros((min(step, j - i - low), n_items), np.int64)
                    np.add.at(scores, (np.repeat(owner[a:b] - low, fan), items[place]), np.repeat(value[a:b], fan))
                    row, item = np.nonzero(scores >= floor)
                    if len(row):
                        at = i + low + row
                        best = _best(np.concatenate([best, np.stack(
                            [item, scores[row, item], docs[at], missing[at]], 1)]), k)
                        last = np.flatnonzero(np.bincount(best[:, 0], minlength=n_items) == k)
                        floor[last] = best[np.searchsorted(best[:, 0], last, side="right") - 1, 1]
        yield pa.RecordBatch.from_arrays([pa.array(best[:, 0]), pa.array(best[:, 2], mask=best[:, 3] > 0),
                                          pa.array(best[:, 1])], names=["item", "doc_id", "score"])
    return run


def _search_block(docs: DataFrame, texts: list[str | None], k: int) -> DataFrame:
    """``item`` (place in ``texts``), ``doc_id`` and ``score`` of the best documents of each partition."""
    bags = [sorted(set(_folded(t or "").split())) for t in texts]
    terms = sorted(set(chain.from_iterable(bags)))
    if not terms:
        return docs.sparkSession.createDataFrame([], "item bigint, doc_id bigint, score bigint")
    number = {term: i for i, term in enumerate(terms)}
    held = np.array([number[t] for bag in bags for t in bag], np.int64)
    owner = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
    start = np.concatenate([[0], np.cumsum(np.bincount(held, minlength=len(terms)))])
    shared = docs.sparkSession.sparkContext.broadcast(pickle.dumps(
        {"terms": terms, "items": owner[np.argsort(held, kind="stable")], "start": start, "n_items": max(1, len(bags))}))

    # At most one row per query term.
    counts = {r.term: r.n for r in docs.mapInArrow(_statistics(shared), "term bigint, n bigint")
              .groupBy("term").agg(F.sum("n").alias("n")).collect()}
    filled, total = counts.get(-1, 0), counts.get(-2, 0)
    weight = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * counts.get(i, 0) + 1)))
                       for i in range(len(terms))], np.int64)
    return docs.mapInArrow(_scores(shared, weight, filled, total, k), "item bigint, doc_id bigint, score bigint")


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best rows of ``docs`` (doc_id, text) for each row of ``items`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score, a saturating term-frequency score with length normalisation in
    whole numbers. Only scores above 0 count; equal scores rank by ascending doc_id, a NULL one last.
    NULL and empty texts have no terms: such documents are never found, and such items find nothing.
    Repeated rows of either table count each. Other columns are ignored; an empty table on either side
    gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    items = items.select("item_id", "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks, found = size // BLOCK_CHARS + 1, []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        names = docs.sparkSession.createDataFrame(
            [(i, r.item_id) for i, r in enumerate(rows)], f"item bigint, item_id {items.schema['item_id'].dataType.simpleString()}")
        best = _search_block(docs, [r.text for r in rows], k)
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        found.append(best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                     .join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out
