"""Mix text sources to target weights by weighted sampling without replacement.

Every source has a target number of words. Whole epochs of a source come first;
the rest of its target is a sample of its documents, drawn with
Efraimidis-Spirakis keys: each document gets an exponential variate divided by
its quality weight, and the documents with the smallest keys are taken until
their summed sizes reach the budget.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.llm.storage import materialise

WORD = r"[^\x20\x09-\x0D]+"
MAX_EPOCHS = 3
# Equal steps of the key's logarithm hold at most about a thousandth of a source each, whatever its quality weights.
BINS_PER_DOUBLING = 256
LAST_BIN = 2**20
# Behind the document that a budget ends at, smaller ones fill what is left of it, up to this many times.
REFILLS = 2


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; NULL text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def letter_share(text: Column) -> Column:
    """Quality weight of a text: its share of letters and spaces, 0.05 at least."""
    other = F.length(F.regexp_replace(text, r"[\p{L}\s]+", ""))
    share = 1 - other / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.coalesce(share, F.lit(0.0)), F.lit(0.05))


def source_targets(source_sizes: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add each source's ``target`` to one row per (source, source_size).

    Sources in code-point order, NULL last, weigh 1, 2, 3, 1, 2, 3 and so on. They
    share the summed size by weight, but no target exceeds ``max_epochs`` times its
    source; what a capped source leaves is shared again among the others. That
    fixed point is ``min(level * weight, cap)`` for one common level. With sources
    sorted by cap per weight the capped ones come first, so the level is the
    first candidate that does not exceed its own source's ratio.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    after = by_ratio.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    levels = (
        source_sizes
        .withColumn("weight", ((F.row_number().over(in_order) - 1) % 3 + 1).cast("double"))
        .withColumn("cap", (max_epochs * F.col("source_size")).cast("double"))
        .withColumn("ratio", F.col("cap") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("level", (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                    / F.sum("weight").over(after))
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "level")))
                    .over(everything)["level"]))
    target = F.least(F.coalesce(F.col("level"), F.lit(0.0)) * F.col("weight"), F.col("cap"))
    return levels.select("source", "source_size", target.alias("target"))


def _place() -> Column:
    return F.struct("_key", "doc_id")


def _key_bin() -> Column:
    return F.least(F.floor(BINS_PER_DOUBLING * F.log2("_key")), F.lit(LAST_BIN)).cast("int")


def _is_behind(after: Column, largest: Column) -> Column:
    """Whether a document with words comes behind ``after`` (NULL: the start) and has up to ``largest`` words."""
    return (F.col("size") > 0) & (F.col("size") <= largest) & F.coalesce(_place() > after, F.lit(True))


def _next_cut(sized: DataFrame, left: DataFrame) -> DataFrame:
    """How far the documents of each source reach in key order until its ``budget`` is used.

    ``left`` has one row per source with words left to take: source, budget, after and largest. Only documents
    behind ``after`` with up to ``largest`` words count. Added are ``edge_bin`` and ``until``: all in earlier bins and
    up to ``until`` are taken. ``stop`` is the first that is not, with its size, NULL if all are, and ``taken`` the words taken.
    """
    rows = (sized.join(left.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
            .where(_is_behind(F.col("after"), F.col("largest"))).withColumn("bin", _key_bin()))
    bins = (rows.groupBy("source", *left.columns[1:], "bin").agg(F.sum("size").alias("bin_size"))
            .withColumn("reached", F.sum("bin_size").over(Window.partitionBy("source").orderBy("bin"))))
    past = F.col("reached") > F.col("budget")
    edges = bins.groupBy("source", *left.columns[1:]).agg(
        F.coalesce(F.min(F.when(past, F.col("bin"))), F.lit(LAST_BIN + 1)).alias("edge_bin"),
        F.coalesce(F.max(F.when(~past, F.col("reached"))), F.lit(0)).alias("before"))
    ranked = Window.partitionBy("source").orderBy("_key", "doc_id")
    in_edge = (rows.select("source", "size", "_key", "doc_id", "bin")
               .join(edges.select(F.col("source").alias("_source"), "edge_bin", "before", "budget"),
                     F.col("source").eqNullSafe(F.col("_source")) & (F.col("bin") == F.col("edge_bin")))
               .withColumn("reached", F.col("before") + F.sum("size").over(ranked))
               .withColumn("tied", F.sum("size").over(Window.partitionBy("source", "_key", "doc_id"))))
    inside = F.col("reached") <= F.col("budget")
    ends = in_edge.groupBy(F.col("source").alias("_source")).agg(
        F.max(F.when(inside, _place())).alias("until"), F.min(F.when(~inside, F.struct("_key", "doc_id", "tied"))).alias("stop"),
        F.max(F.when(inside, F.col("reached"))).alias("reached"))
    return (edges.join(ends, F.col("source").eqNullSafe(F.col("_source")), "left")
            .select(*left.columns, "edge_bin", "until", "stop", F.coalesce("reached", "before").alias("taken")))


def mix_sources(docs: DataFrame, weight: Column | None = None, seed: int = 17,
                max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` to every row of ``docs``.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; its other columns pass through,
    and one named like an added column is replaced. ``copies`` is how often the mix
    uses the row, from 0 to ``max_epochs``, and ``taken`` the words that makes. Behind a
    row that does not fit the rest of a budget, smaller ones fill it.

    A NULL or empty text has size 0 and only joins whole epochs. A NULL source is a
    source. A NULL weight counts as 1; a weight of 0 or less ranks last. Keys depend
    on ``doc_id`` and ``seed`` alone, so reruns agree, and repeated rows are taken
    together. An empty table gives an empty result.

    A hot source is never sorted: sizes are summed per bin of the key, and only the
    bin that the budget ends in is looked at row by row. Texts are not shuffled unless there are so many
    sources that their plan is too large to send to all tasks.
    """
    weight = letter_share(F.col("text")) if weight is None else weight
    weight = F.coalesce(weight.cast("double"), F.lit(1.0))
    uniform = (F.pmod(F.xxhash64(F.col("doc_id"), F.lit(seed)), F.lit(2**52)) + 0.5) / F.lit(2.0**52)
    key = F.when(weight > 0, -F.log(uniform) / weight).otherwise(F.lit(float("inf")))
    added = ["size", "source_size", "target", "copies", "taken"]
    kept = [c for c in docs.columns if c not in added]
    keyed = docs.select(*kept, word_count(F.col("text")).alias("size"), key.alias("_key"))
    sized = materialise(keyed.select("source", "size", "_key", "doc_id"), "mixture-keys")

    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = materialise(sources.withColumn("epochs", epochs.cast("int")), "mixture-sources")
    place_type = sized.select(_place()).schema[0].dataType
    left = sources.select("source", (F.col("target") - F.col("epochs") * F.col("source_size")).alias("budget"),
                          F.lit(None).cast(place_type).alias("after"), F.lit(2**62).alias("largest"))
    cuts = []
    for _ in range(1 + REFILLS):
        cuts.append(materialise(_next_cut(sized, left.where("budget > 0")), "mixture-cuts"))
        rest = F.col("budget") - F.col("taken")
        left = cuts[-1].where("stop IS NOT NULL").select(
            "source", rest.alias("budget"), F.struct("stop._key", "stop.doc_id").alias("after"), F.floor(rest).alias("largest"))

    # The first document that did not fit is taken after all if that brings the sum nearer to the budget.
    first, rest = F.min("stop"), F.min(F.col("budget") - F.col("taken"))
    by_source = (reduce(DataFrame.unionByName, cuts).groupBy(F.col("source").alias("_source"))
                 .agg(F.collect_list(F.struct("after", "until", "edge_bin", "largest")).alias("cuts"),
                      F.when(first["tied"] < 2 * rest, first).alias("extra")))
    plan = (sources.join(by_source, F.col("source").eqNullSafe(F.col("_source")), "left")
            .select(F.col("source").alias("_source"), "source_size", "target", "epochs", "cuts", "extra"))
    # Written first, the plan has a known size: a small one is sent to all tasks, and texts stay where they are.
    plan = materialise(plan, "mixture-plan")
    drawn = F.exists("cuts", lambda c: _is_behind(c["after"], c["largest"]) & (
        (_key_bin() < c["edge_bin"]) | F.coalesce(_place() <= c["until"], F.lit(False))))
    extra = (F.col("size") > 0) & (_place() == F.struct("extra._key", "extra.doc_id"))
    copies = F.col("epochs") + (F.coalesce(drawn, F.lit(False)) | F.coalesce(extra, F.lit(False))).cast("int")
    return (keyed.join(plan, F.col("source").eqNullSafe(F.col("_source")))
            .select(*kept, "size", "source_size", "target", copies.alias("copies"),
                    (copies * F.col("size")).alias("taken")))


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """The mix itself: every row as often as its ``copies`` says."""
    return (mixed.where("copies > 0")
            .withColumn("_copy", F.explode(F.expr("sequence(1, copies)"))).drop("_copy"))
