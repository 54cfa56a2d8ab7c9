"""Score texts for toxicity with a subsequence string kernel and a support vector machine.

The kernel compares short strings by the runs of four characters they share in order, gaps
allowed; a run counts less the longer the stretch that it spans. An insult
with a character put in, left out or a new ending therefore stays close to its
plain form. Training and scoring look at single words, split at white space; three or more single
characters in a row count as one more word, so an insult spelled with spaces is seen, too. A clean
document makes all of its words clean, and a toxic document is toxic through the words that
respond most. An insult made of several harmless words is not seen. A fixed set of landmark
words gives every word Nystroem features, on which a linear support vector machine is fitted. Its
decision is a sum over runs, so it is folded into one table of run weights, and scoring a word
costs a few dozen look-ups instead of a kernel with every landmark.

A document's score is a logistic function of its two strongest word responses, so
one doubtful word in a long text is not enough.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPELLED = re.compile(r"(?<!\S)\S(?:\s\S){2,}(?!\S)")
SPAN = 6
DECAY = 0.6
WINDOW = 24
GAPS = [(a, b, c) for c in range(3, SPAN) for b in range(2, c) for a in range(1, b)]
TABLE = 2**20


@dataclass
class ToxicityModel:
    """Quad weights and bias of the word classifier, and the logistic map of document scores."""

    quads: np.ndarray
    bias: float
    pooling: np.ndarray


def distinct_words(text: str | None) -> set[str]:
    """Lower-case words of a text, with words that are spelled with spaces put together."""
    text = (text or "").lower()
    return {*text.split(), *("".join(run.split()) for run in SPELLED.findall(text))}


def _characters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Character codes of each word, padded with 0, and each row's word; long words give overlapping rows.

    Codes start and end with a mark; anything but a letter only widens gaps.
    """
    rows, owner = [], []
    for k, word in enumerate(words):
        marked = f"^{word.lower()}$"
        for start in range(0, max(1, len(marked) - WINDOW // 2), WINDOW // 2):
            rows.append(marked[start:start + WINDOW].ljust(WINDOW, "\0"))
            owner.append(k)
    points = np.frombuffer("".join(rows).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, WINDOW)
    letters = (points >= 97) & (points <= 122)
    codes = np.where(letters, points - 96, 0)
    codes = np.where(points >= 0xC0, 29 + points % 35, codes)
    codes = np.where(points == ord("^"), 27, np.where(points == ord("$"), 28, codes))
    return codes.astype(np.int32), np.array(owner)


def _quads(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Quad codes of each row and their weights; weight 0 where a gap or the padding is hit."""
    ids, weights = [], []
    for a, b, c in GAPS:
        parts = [codes[:, at:WINDOW - c + at].astype(np.uint32) for at in (0, a, b, c)]
        code = ((parts[0] * 64 + parts[1]) * 64 + parts[2]) * 64 + parts[3]
        ids.append(code * np.uint32(2654435761) >> np.uint32(12))
        weights.append(np.float32(DECAY ** (c - 3)) * np.all([x > 0 for x in parts], axis=0))
    weights = np.concatenate(weights, 1)
    return np.concatenate(ids, 1), weights / np.maximum(np.sqrt((weights**2).sum(1, keepdims=True)), 1e-9)


def word_responses(words: list[str], quads: np.ndarray, bias: float) -> np.ndarray:
    """Decision value of each word; a long word responds as its strongest part."""
    out = np.full(len(words), -np.inf)
    for start in range(0, len(words), 5_000):
        codes, owner = _characters(words[start:start + 5_000])
        ids, weights = _quads(codes)
        np.maximum.at(out, owner + start, (quads[ids] * weights).sum(1) + bias)
    return out


def _fit_svm(x: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int = 250, penalty: float = 1e-5):
    """Linear support vector machine with squared hinge loss, by accelerated gradient steps."""
    x1 = np.hstack([x, np.ones((len(x), 1))])
    rate = 1 / (2 * np.linalg.norm(x1 * np.sqrt(weight / weight.sum())[:, None], 2) ** 2 + penalty)
    w = previous = np.zeros(x1.shape[1])
    for step in range(steps):
        ahead = w + step / (step + 3) * (w - previous)
        slack = np.maximum(0, 1 - y * (x1 @ ahead)) * weight / weight.sum()
        previous, w = w, ahead - rate * (penalty * ahead - 2 * x1.T @ (slack * y))
    return w[:-1], w[-1]


def _kernel(a: tuple, b: tuple, chunk: int = 200) -> np.ndarray:
    """Subsequence kernel between two lists of words given by their quads."""
    used, place = np.unique(b[0], return_inverse=True)
    dense = np.zeros((len(used), len(b[0])), np.float32)
    np.add.at(dense, (place.reshape(b[0].shape), np.arange(len(b[0]))[:, None]), b[1])
    out = np.empty((len(a[0]), len(b[0])))
    for s in range(0, len(a[0]), chunk):
        at = np.minimum(np.searchsorted(used, a[0][s:s + chunk]), len(used) - 1)
        hit = (used[at] == a[0][s:s + chunk]) * a[1][s:s + chunk]
        spread = np.zeros((len(at), len(used)), np.float32)
        row, column = np.nonzero(hit)
        np.add.at(spread, (row, at[row, column]), hit[row, column])
        out[s:s + chunk] = spread @ dense
    return out


def _fit_words(words: np.ndarray, positives: np.ndarray, times: np.ndarray, negatives: np.ndarray,
               marks: np.ndarray) -> tuple[np.ndarray, float]:
    """Run weights and bias that separate positive from negative words, with ``marks`` as landmarks."""
    def features(index: np.ndarray) -> tuple[tuple, np.ndarray]:
        codes, part_of = _characters([words[i] for i in index])
        return _quads(codes), part_of

    landmarks, _ = features(marks)
    values, vectors = np.linalg.eigh(_kernel(landmarks, landmarks))
    kept = values > 1e-6 * values[-1]
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    y = np.concatenate([np.ones(len(positives)), -np.ones(len(negatives))])
    weight = np.concatenate([times / times.sum(), np.full(len(negatives), 1 / len(negatives))])
    # A long word is several examples, one for each part, and they share its weight.
    examples, word = features(np.concatenate([positives, negatives]))
    w, bias = _fit_svm(_kernel(examples, landmarks) @ whiten, y[word], (weight / np.bincount(word))[word])
    table = np.zeros(TABLE)
    np.add.at(table, landmarks[0], landmarks[1] * (whiten @ w)[:, None])
    return table, bias


def fit(docs: DataFrame, labels: DataFrame, max_documents: int = 4000, long_text: int = 12_000, landmarks: int = 320,
        rounds: int = 3, seed: int = 7) -> ToxicityModel:
    """Fit on a bounded sample of the ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic 0/1) call toxic or clean.

    At most ``max_documents`` clean documents and half as many toxic ones are taken. Texts of more than
    ``long_text`` characters only count for a label that has no shorter ones, because the label of a short
    text says more about its words. Texts are drawn by their hashes, so only the texts drawn leave the
    executors. Rows without a label, an id or a text are ignored. With no toxic or no clean text at
    all, the model gives every text a low score.
    """
    mark = F.xxhash64("text", F.lit(seed)).alias("_mark")
    thin = docs.where("text <> ''").select("doc_id", mark, (F.length("text") > long_text).alias("_long"))
    pool = thin.join(labels.where("toxic IN (0, 1)").select("doc_id", "toxic"), "doc_id").drop_duplicates(["_mark", "toxic"])
    drawn = []
    for label, size in ((1, max_documents // 2), (0, max_documents)):
        rows = pool.where(F.col("toxic") == label).orderBy("_long", "_mark").limit(size).collect()
        drawn += [r for r in rows if not r["_long"]] or rows
    chosen = docs.sparkSession.createDataFrame(
        [(r["_mark"], int(r["toxic"])) for r in drawn], "_mark bigint, toxic int")
    sample = docs.select(mark, "text").join(F.broadcast(chosen), "_mark").drop_duplicates(["_mark", "toxic"])
    return fit_sample(sample.orderBy("toxic", "_mark").select("text", "toxic").toPandas(), landmarks, rounds, seed)


def fit_sample(sample: pd.DataFrame, landmarks: int = 320, rounds: int = 3, seed: int = 7) -> ToxicityModel:
    """Fit on all rows of ``sample`` (text, toxic 0/1)."""
    toxic = sample["toxic"].to_numpy().astype(bool)
    if toxic.all() or not toxic.any():
        return ToxicityModel(np.zeros(TABLE), 0.0, np.array([0.0, 0.0, -3.0]))

    number: dict[str, int] = {}
    bags = [np.array([number.setdefault(w, len(number)) for w in sorted(distinct_words(t))], np.int64)
            for t in sample["text"]]
    flat, words = np.concatenate(bags), np.array(list(number), dtype=object)
    owner = np.repeat(np.arange(len(bags)), [len(bag) for bag in bags])
    bad = np.bincount(flat[toxic[owner]], minlength=len(words))
    good = np.bincount(flat[~toxic[owner]], minlength=len(words))
    # How much more often toxic texts hold the word than clean ones; rare words stay near 0.
    lift = np.log((bad + 0.2) / (toxic.sum() + 1)) - np.log((good + 0.2) / ((~toxic).sum() + 1))
    rng = np.random.default_rng(seed)
    response = lift * np.sqrt(bad)
    strong = np.argsort(-response, kind="stable")[:landmarks // 2]
    clean = rng.permutation(np.flatnonzero(good > 0))
    rank = np.arange(len(flat)) - np.searchsorted(owner, owner)
    quads, bias = np.zeros(TABLE), 0.0
    for step in range(rounds):
        # Words stand for the toxic sentences of each toxic text: first all that no clean text
        # has, then the three that respond most.
        order = np.lexsort((-response[flat], owner))
        picked = flat[toxic[owner]] if step == 0 else flat[order[(rank < 3) & toxic[owner]]]
        positives, times = np.unique(picked[good[picked] == 0] if step == 0 else picked, return_counts=True)
        sure = np.isin(positives, positives[np.argsort(-response[positives], kind="stable")[:3000]]) & (lift[positives] > 2)
        positives, times = positives[sure], times[sure]
        # Besides a sample, the clean words that were closest to being called toxic.
        hard = clean[np.argsort(-response[clean], kind="stable")[:2_000]] if step else clean[:0]
        negatives = np.unique(np.concatenate([clean[:6_000], hard]))
        negatives = negatives[lift[negatives] < 2]
        if step:
            strong = positives[np.argsort(-times * (response[positives] > 0), kind="stable")[:landmarks // 2]]
        marks = np.unique(np.concatenate([strong, negatives[np.argsort(-good[negatives], kind="stable")[:landmarks // 4]],
                                          clean[:landmarks // 4]]))
        quads, bias = _fit_words(words, positives, times, negatives, marks)
        response = word_responses(list(words), quads, bias)

    # The map to scores is fitted on responses of models that have not seen the word.
    side = np.arange(len(words)) % 2
    for half in (0, 1):
        seen = side[positives] != half
        if seen.any():
            part = _fit_words(words, positives[seen], times[seen], negatives[side[negatives] != half],
                              marks[side[marks] != half])
            response[side == half] = word_responses(list(words[side == half]), *part)

    top = _top_two(response[flat], owner, len(bags))
    x, y = np.hstack([top, np.ones((len(top), 1))]), toxic.astype(float)
    weight = np.full(len(y), 1 / len(y))
    pooling = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ pooling))
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(3)
        pooling = pooling + np.linalg.solve(curve, x.T @ (weight * (y - p)) - 1e-3 * pooling)
    return ToxicityModel(quads, float(bias), pooling)


def _top_two(response: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """The two largest responses of each owner, within -3 to 3; -3 where there is none."""
    order = np.lexsort((-response, owner))
    owner, response = owner[order], np.clip(response[order], -3, 3)
    rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
    top = np.full((n, 2), -3.0)
    for k in range(2):
        top[owner[rank == k], k] = response[rank == k]
    return top


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) to every row of ``docs``.

    Only ``text`` is looked at, and all of it. A NULL, empty or blank text has no response and
    gets the lowest score. Columns already named like the added ones are replaced; an empty
    table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        m = shared.value
        known: dict[str, float] = {}
        for texts in batches:
            out = np.full((len(texts), 2), -3.0)
            split = [distinct_words(t) for t in texts]
            new = list(set().union(*split) - known.keys())
            if len(known) > 1_000_000:
                known, new = {}, list(set().union(*split))
            known.update(zip(new, np.clip(word_responses(new, m.quads, m.bias), -3, 3).tolist()))
            for i, bag in enumerate(split):
                best = sorted(map(known.__getitem__, bag), reverse=True)[:2]
                out[i, :len(best)] = best
            yield pd.Series(1 / (1 + np.exp(-(out @ m.pooling[:2] + m.pooling[2]))))

    kept = [c for c in docs.columns if c not in ("score", "predicted")]
    return (docs.select(*kept, score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
