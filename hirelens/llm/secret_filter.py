"""Tell leaked credentials from harmless look-alikes with a random forest.

Any long token with a digit in it is a candidate, and so is any value assigned to a password, token,
secret or key. This finds every key but also commit ids, checksums and the like. The forest decides from the candidate's length and
characters, how likely its character transitions are in ordinary words, how much of it
dictionary words cover, the path of its document and the words around it.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{16,}=*")
ASSIGNED = re.compile(r"(?:password|passwd|pwd|token|secret|key)s?[\"']?\s*(?::=|=>|={1,3}|:)\s*"
                      r"(?:\"([^\"\n]+)\"|'([^'\n]+)'|((?:[^\s\"']\S*)?[^\s\"'.,;)}\]>]))", re.I)
CONTEXT_CHARS = 80
# Documents per document that holds a dictionary word. This bounds the dictionary, which every task holds, whatever the
# corpus size: at most this many times the words of a mean document.
RARITY = 10_000
PATH_BUCKETS, WORD_BUCKETS = 8, 48
CANDIDATES = "doc_id bigint, start bigint, value string, features array<double>"


@dataclass
class SecretFilter:
    """Ordinary words, log-probabilities of their character transitions, and the forest."""

    words: frozenset
    transitions: np.ndarray
    forest: RandomForestClassificationModel


def _code(text: str) -> np.ndarray:
    points = np.frombuffer(text.lower().encode("latin-1", "replace"), np.uint8)
    return np.where((points >= 97) & (points <= 122), points - 96, np.where((points >= 48) & (points <= 57), 27, 0))


def _coverage(value: str, words: frozenset) -> float:
    """Share of the candidate that dictionary words of four letters or more cover, longest first."""
    low, at, covered = value.lower(), 0, 0
    while at < len(low):
        size = next((n for n in range(min(12, len(low) - at), 3, -1) if low[at:at + n] in words), 0)
        covered += size
        at += size or 1
    return covered / len(low)


def _values(text: str) -> list[tuple[int, str]]:
    """Start and value of every candidate in the text."""
    found = {(m.start(), m[0]) for m in CANDIDATE.finditer(text)}
    found.update((m.start(m.lastindex), m[m.lastindex]) for m in ASSIGNED.finditer(text))
    return sorted(found)


def _features(text: str, start: int, value: str, path: str, words: frozenset, transitions: np.ndarray) -> list[float]:
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "s" for c in value]
    shares = [kinds.count(k) / len(kinds) for k in "duls"]
    changes = sum(a != b for a, b in zip(kinds, kinds[1:])) / len(kinds)
    code = _code(value)
    entropy = -sum(n / len(value) * np.log2(n / len(value)) for n in Counter(value).values())
    paths, near = np.zeros(PATH_BUCKETS), np.zeros(WORD_BUCKETS)
    for part in re.findall(r"\w+", path.lower()):
        paths[zlib.crc32(part.encode()) % PATH_BUCKETS] = 1
    before = re.findall(r"\w+|[=:]", text[max(0, start - CONTEXT_CHARS):start].lower())[-3:]
    after = re.findall(r"\w+", text[start + len(value):start + len(value) + CONTEXT_CHARS].lower())[:1]
    for side, found in (("b", before), ("a", after)):
        for word in found:
            near[zlib.crc32(f"{side}{word}".encode()) % WORD_BUCKETS] = 1
    likely = float(transitions[code[:-1], code[1:]].mean()) if len(code) > 1 else 0.0
    return [len(value), *shares, changes, likely, entropy,
            _coverage(value, words), *paths, *near]


def find_candidates(docs: DataFrame, words: frozenset, transitions: np.ndarray) -> DataFrame:
    """doc_id, start (in characters), value and features of every candidate in ``docs`` (doc_id, path, text)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(None if pd.isna(doc_id) else int(doc_id), start, value,
                     _features(text, start, value, path or "", words, transitions))
                    for doc_id, path, text in zip(batch["doc_id"], batch["path"], batch["text"]) if text
                    for start, value in _values(text)]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "value", "features"]).astype({"doc_id": "Int64"})
    return docs.select("doc_id", "path", "text").mapInPandas(run, CANDIDATES)


def word_statistics(docs: DataFrame) -> tuple[frozenset, np.ndarray]:
    """The common words of all ``docs`` (text), and log-probabilities of the character transitions in all their words.

    A word counts once a document, and from three documents on. It is common if one document in ``RARITY`` has it.
    """
    found = F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}{4,12})"), F.lit(1))
    counts = (docs.select(F.explode(F.array_distinct(found)).alias("word"))
              .groupBy("word").agg(F.count("*").alias("n")).where("n > 2").cache())
    words = frozenset(r["word"] for r in counts.where(F.col("n") >= docs.count() / RARITY).select("word").collect())
    # One sign stands for all letters beyond a to z, so there are few pairs in any script.
    plain = F.regexp_replace("word", "[^a-z]", "-")
    steps = F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring(plain, i, F.lit(2))))
    pairs = np.ones((28, 28))
    for row in counts.select(steps.alias("pair"), "n").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        code = _code(row["pair"])
        pairs[code[0], code[1]] += row["n"]
    counts.unpersist()
    return words, np.log(pairs / pairs.sum(1, keepdims=True))


def fit(labelled: DataFrame, max_documents: int = 4000, trees: int = 40, seed: int = 5) -> SecretFilter:
    """Train the forest on a bounded sample of ``labelled``: doc_id, path, text and ``secrets``, the findings confirmed in the text.

    Every other candidate in these texts is a false positive. The forest sees at most ``max_documents``, rows without a
    doc_id left out; words are counted over all of them. Without any candidate there is no forest, and nothing
    counts as a secret.
    """
    # Only ids are sorted; the texts drawn are then fetched by these few ids.
    drawn = labelled.select("doc_id").dropna().distinct().orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(max_documents)
    sample = labelled.join(F.broadcast(drawn), "doc_id", "left_semi").cache()
    words, transitions = word_statistics(labelled)
    found = find_candidates(sample, words, transitions).join(sample.select("doc_id", "secrets"), "doc_id")
    rows = found.select(array_to_vector("features").alias("features"),
                        F.coalesce(F.array_contains("secrets", F.col("value")), F.lit(False)).cast("double").alias("label"))
    forest = None if rows.isEmpty() else RandomForestClassifier(
        numTrees=trees, maxDepth=10, seed=seed, featureSubsetStrategy="onethird").fit(rows)
    sample.unpersist()
    return SecretFilter(words, transitions, forest)


def find_secrets(docs: DataFrame, model: SecretFilter) -> DataFrame:
    """doc_id, start, value, probability and is_secret of every candidate in ``docs`` (doc_id, path, text).

    Rejected candidates are returned too, with ``is_secret`` false. NULL and empty texts have none. Repeated
    rows give repeated findings; other columns are ignored, and a NULL path has no path words.
    """
    scored = find_candidates(docs, model.words, model.transitions).withColumn("features", array_to_vector("features"))
    probability = F.lit(0.0)
    if model.forest is not None:
        scored = model.forest.transform(scored)
        # Class 1 is missing if no finding was confirmed.
        probability = F.coalesce(F.try_element_at(vector_to_array("probability"), F.lit(2)), F.lit(0.0))
    return scored.select("doc_id", "start", "value", probability.alias("probability"),
                         (probability >= 0.5).alias("is_secret"))
