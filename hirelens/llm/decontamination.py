"""Find benchmark items inside documents, verbatim or nearly so.

Texts are compared by their shingles of five words. A window as long as an item can
only be similar to it if both share one of the item's anchor shingles, so one window
is laid around every anchor found in a document. Windows and items get 63-bit SimHash
fingerprints, indexed by their anchor and 21 blocks of 3 bits: two fingerprints that differ in up to 20
bits agree on at least one whole block. Candidates within that radius are verified by
the exact similarity of their shingles, weighted by how often each occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.storage import materialise

SHINGLE = 5
SIMILARITY = 0.8
BLOCKS, BLOCK_BITS = 21, 3
RADIUS = BLOCKS - 1

SIMHASH = """aggregate(sequence(0, 62), 0L, (bits, b) -> bits | if(
    2 * aggregate(shingles, 0, (ones, h) -> ones + cast(shiftrightunsigned(h, b) & 1L as int)) > size(shingles),
    shiftleft(1L, b), 0L))"""
COMMON_WEIGHT = """aggregate(array_distinct(w.shingles), 0, (common, x) -> common + least(
    size(filter(w.shingles, y -> y = x)), size(filter(i.shingles, y -> y = x))))"""


def shingle_hashes(df: DataFrame, text: str, *keep: str) -> DataFrame:
    """``keep`` and ``shingles``: a hash for each run of five words, in text order.

    Words are runs of letters, marks and digits, in lower case. Texts of fewer than five
    words, empty and NULL ones have NULL.
    """
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), "")

    def hashes(w: Column) -> Column:
        starts = F.when(F.size(w) >= SHINGLE, F.sequence(F.lit(0), F.size(w) - SHINGLE))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE)]))

    # The one-element array binds the words to a name, so that they are split once a text, not once a shingle.
    return df.select(*keep, F.transform(F.array(words), hashes)[0].alias("shingles"))


def _blocks() -> Column:
    """One key for the anchor ``h`` and each block of the fingerprint with its number."""
    return F.explode_outer(F.expr(f"transform(sequence(0, {BLOCKS - 1}), b -> "
                                  f"xxhash64(h, b, shiftrightunsigned(simhash, {BLOCK_BITS} * b) & 7L))"))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return doc_id, item_id and similarity for every benchmark item found in a document.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other columns are
    ignored. Similarity is the shared weight of shingles over their total weight, 0.8
    or more, and the largest of a document's windows counts. Case, punctuation and white
    space do not matter. Items and documents of fewer than five words, empty and NULL ones
    match nothing. Rows that repeat a doc_id are one document; NULL ids are kept as such.
    Empty tables give an empty result.
    """
    items = materialise(
        shingle_hashes(benchmark, "text", "item_id").where(F.col("shingles").isNotNull())
        .select("item_id", "shingles", F.size("shingles").alias("n"), F.expr(SIMHASH).alias("simhash")),
        "benchmark-items")
    # A similar window lacks at most n - ceil(0.8 n) of the item's shingles, so one more is sure to hit.
    n_anchors = (F.col("n") - F.ceil(SIMILARITY * F.col("n")) + 1).cast("int")
    by_hash = F.array_sort(F.transform("shingles", lambda h, i: F.struct(h.alias("h"), i.alias("offset"))))
    anchored = items.select("*", F.explode(F.slice(by_hash, F.lit(1), n_anchors)).alias("a")).select("*", "a.h", "a.offset")
    anchors = anchored.select("n", "h", "offset").distinct()

    placed = (shingle_hashes(docs, "text", "doc_id")
              .select("doc_id", F.size("shingles").alias("size"), "shingles")
              .select("doc_id", "size", F.posexplode_outer("shingles").alias("pos", "h"))
              .join(anchors, "h"))
    start = F.greatest(F.lit(0), F.least(F.col("pos") - F.col("offset"), F.col("size") - F.col("n")))
    places = materialise(
        placed.select("doc_id", start.alias("start"), "n", "h")
        .groupBy("doc_id", "start", "n").agg(F.collect_set("h").alias("anchors"))
        .select("doc_id", F.struct("start", "n", "anchors").alias("place")).groupBy("doc_id").agg(F.collect_set("place").alias("places")), "benchmark-windows")

    hit = docs.select("doc_id", "text").alias("d").join(
        places.alias("p"), F.col("d.doc_id").eqNullSafe(F.col("p.doc_id"))).select("d.doc_id", "text", "places")
    cut = F.transform("places", lambda p: F.struct(
        p["n"].alias("n"), p["anchors"].alias("anchors"), F.slice("shingles", p["start"] + 1, p["n"]).alias("shingles")))
    windows = (shingle_hashes(hit, "text", "doc_id", "places")
               .select("doc_id", F.explode_outer(cut).alias("window")).select("doc_id", "window.*")
               .withColumn("window_id", F.xxhash64("n", "shingles")))
    windows = materialise(windows, "benchmark-window-shingles")
    distinct = (windows.groupBy("window_id").agg(F.first("n").alias("n"), F.first("shingles").alias("shingles"),
                                                 F.flatten(F.collect_set("anchors")).alias("anchors"))
                .withColumn("simhash", F.expr(SIMHASH)).withColumn("h", F.explode_outer(F.array_distinct("anchors"))))

    indexed = distinct.withColumn("block", _blocks()).alias("w")
    candidates = (indexed.join(anchored.dropDuplicates(["item_id", "h"]).withColumn("block", _blocks()).alias("i"), ["n", "block"])
                  .where(F.bit_count(F.col("w.simhash").bitwiseXOR(F.col("i.simhash"))) <= RADIUS)
                  .dropDuplicates(["window_id", "item_id"]))
    common = F.expr(COMMON_WEIGHT)
    total = F.size("w.shingles") + F.size("i.shingles") - common
    similar = (candidates.select("window_id", "item_id", (common / total).alias("similarity"))
               .where(F.col("similarity") >= SIMILARITY))
    return (windows.select("doc_id", "window_id").join(similar, "window_id")
            .groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity")))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, key: str) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; all their columns stay.

    ``key`` names a column that is different in every row and never NULL.
    """
    found = find_benchmark_items(docs.select(F.col(key).alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("_found")).distinct()
    found = materialise(found, "contaminated")
    return docs.join(found, docs[key] == found["_found"], "left_anti")
