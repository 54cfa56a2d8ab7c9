"""Group spelling variants: words that differ by one inserted, deleted or replaced character.

Words are decomposed into grams of variable length. The gram dictionary holds the grams that
very many words share; a gram grows while it is in the dictionary, so common letters only
count together with their neighbours. Each word is cut into grams from its start and, apart from that, from its end.

One edit affects at most one gram of either cut. All grams before it and all after it stay the same in
the other word. So for each place of an edit, the lists of the unaffected grams are merged by one
join on all of them together, and only words that share them all meet. The pairs found are verified.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.storage import materialise

RUN = "[a-zÀ-ÿ]"
MIN_LENGTH = 7
LONGEST = 3
SHARE = 0.1


def word_counts(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``word`` and ``n`` for every word of at least ``min_length`` letters in ``docs`` (text).

    Words are maximal runs of Latin letters up to U+00FF; only A-Z are lower-cased. NULL has none.
    """
    pattern = re.compile(f"{RUN}{{{min_length},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                if text:
                    counts.update(pattern.findall(text.encode("utf-8", "surrogatepass").lower()
                                                  .decode("utf-8", "surrogatepass")))
                if len(counts) > 500_000:
                    yield _counts(counts)
                    counts = Counter()
        yield _counts(counts)

    return (docs.select("text").mapInArrow(run, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _counts(counts: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
                                      names=["word", "n"])


def gram_dictionary(words: DataFrame, share: float = SHARE, longest: int = LONGEST) -> set[str]:
    """Grams shorter than ``longest`` that come up more than ``share`` times per word.

    There are fewer than the mean word length times ``longest`` / ``share`` of them, however many words there are.
    """
    grams = F.flatten(F.transform(
        F.sequence(F.lit(1), F.length("word")),
        lambda p: F.transform(F.sequence(F.lit(1), F.lit(longest - 1)), lambda q: F.substring("word", p, q))))
    # Near the end of a word, longer grams are cut short and count as shorter ones; that only makes these more common.
    counts = words.where("word <> ''").select(F.explode(grams).alias("gram")).groupBy("gram").agg(F.count("*").alias("n"))
    return {r.gram for r in counts.where(F.col("n") > F.lit(share * words.count())).select("gram").collect()}


def gram_cuts(word: str, dictionary: set[str], longest: int = LONGEST) -> list[int]:
    """Where the grams of ``word`` start, from its first character on; the end counts if a gram is complete there.

    A gram ends by what it holds and where it starts, never by what follows, so an edit further on doesn't
    move it. Far into very long words grams get longer, which keeps their number small.
    """
    cuts = [0]
    while cuts[-1] < len(word):
        start = cuts[-1]
        end = start + max(1, start // 8)
        while end - start < longest and word[start:end] in dictionary:
            end += 1
        if end > len(word):
            break
        cuts.append(end)
    return cuts


def unaffected_parts(word: str, dictionary: set[str], mirrored: set[str]) -> list[tuple[int, int]]:
    """For each place of an edit, how many characters before and after it lie in grams it can't affect.

    Words at edit distance 1 have one of these pairs in common, with the same characters in both parts.
    """
    left, right = gram_cuts(word, dictionary), gram_cuts(word[::-1], mirrored)
    parts, k, j = [], 0, len(right) - 1
    # Even places are the gaps between characters, odd places the characters.
    for place in range(2 * len(word) + 1):
        while k + 1 < len(left) and left[k + 1] <= place // 2:
            k += 1
        while right[j] > len(word) - (place + 1) // 2:
            j -= 1
        if not parts or parts[-1] != (left[k], right[j]):
            parts.append((left[k], right[j]))
    return parts


def near_pairs(words: DataFrame, share: float = SHARE) -> DataFrame:
    """Each pair of different ``words`` (word, n) at edit distance 1 once: a, n_a, b, n_b."""
    dictionary = gram_dictionary(words, share)
    mirrored = {gram[::-1] for gram in dictionary}

    @F.pandas_udf("array<struct<before:int,after:int>>")
    def parts(column: pd.Series) -> pd.Series:
        return column.map(lambda w: [{"before": a, "after": b} for a, b in unaffected_parts(w, dictionary, mirrored)])

    lists = words.select("word", "n", F.explode(parts("word")).alias("kept")).select(
        "word", "n", F.xxhash64(F.expr("left(word, kept.before)"), F.expr("right(word, kept.after)")).alias("grams"))
    a = lists.select("grams", F.col("word").alias("a"), F.col("n").alias("n_a"))
    b = lists.select("grams", F.col("word").alias("b"), F.col("n").alias("n_b"))
    near = (F.col("a") < F.col("b")) & (F.abs(F.length("a") - F.length("b")) <= 1) & (F.levenshtein("a", "b", 1) == 1)
    return a.join(b, (a["grams"] == b["grams"]) & near).select("a", "n_a", "b", "n_b").distinct()


def spelling_variants(words: DataFrame, factor: int = 10, share: float = SHARE) -> DataFrame:
    """The usual form of each row of ``words`` (word, n), which must hold each word once.

    Returns word, n, n_near (words at edit distance 1), form (the most common of them, the first in code-point order if
    several are, provided that it is at least ``factor`` times as common), form_n and root (the end of the
    chain of forms). A word without a form has NULL there and is its own root. Rows with a NULL word or
    count are left out, an empty word counts like any other, other columns are ignored, and an empty table
    gives an empty result.
    """
    words = materialise(words.select("word", F.col("n").cast("bigint").alias("n")).dropna(), "words")
    pairs = materialise(near_pairs(words, share), "near-words")
    both = pairs.select(F.col("a").alias("word"), F.struct((-F.col("n_b")).alias("less"), F.col("b").alias("form")).alias("near")
                        ).unionByName(pairs.select(F.col("b").alias("word"), F.struct(
                            (-F.col("n_a")).alias("less"), F.col("a").alias("form")).alias("near")))
    near = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min("near").alias("near"))
    usual = -F.col("near.less") >= factor * F.col("n")
    found = materialise(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("near.form")).alias("form"),
        F.when(usual, -F.col("near.less")).alias("form_n")), "usual-forms")

    # Each step of a chain is `factor` times as common, so chains are short; each join doubles their reach.
    most = found.agg(F.max("n")).first()[0] or 1
    links = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(1 + math.log(max(most, 2), factor)))):
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = materialise(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")),
                            "root-forms")
    return (found.join(links, "word", "left")
            .select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root")))
