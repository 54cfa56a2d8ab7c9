"""Hash the words and shingles of many texts at once with numpy."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_MASK = 2**64 - 1


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n, base, np.uint64)]))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every word; A-Z count as a-z, words end at ASCII white space."""
    data = [t.encode("utf-8", "surrogatepass") for t in texts]
    ends = np.cumsum([len(d) + 1 for d in data]) if data else np.zeros(0, np.int64)
    b = np.frombuffer(b" ".join(data) + b" ", np.uint8)
    if not data:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    b = b + np.uint8(32) * ((b >= 65) & (b <= 90))
    word = np.concatenate([[False], (b != 32) & ((b < 9) | (b > 13))]).astype(np.int8)
    edges = np.diff(np.append(word, 0))
    first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    terms = (b.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(b) - 1)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(terms, dtype=np.uint64)])
    hashes = mix((sums[last] - sums[first]) * _powers(_INVERSE, len(b))[first])
    return np.searchsorted(ends, first, side="right"), hashes


def shingle_sets(texts: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every distinct shingle of ``width`` words, sorted by both.

    A text with fewer words has its whole word sequence as its only shingle, and a text
    without words has none.
    """
    doc, words = word_hashes(texts)
    odd = [np.uint64(pow(_BASE, 2 * k + 3, 2**64) | 1) for k in range(width)]
    counts = np.bincount(doc, minlength=len(texts))
    starts = np.cumsum(counts) - counts
    n = max(0, len(words) - width + 1)
    full = np.flatnonzero(doc[:n] == doc[len(doc) - n:]) if n else np.zeros(0, np.int64)
    hashes = [sum((words[full + k] * odd[k] for k in range(width)), np.zeros(len(full), np.uint64))]
    docs = [doc[full]]
    for length in range(1, width):
        short = np.flatnonzero(counts == length)
        hashes.append(sum((words[starts[short] + k] * odd[k] for k in range(length)),
                          np.full(len(short), length, np.uint64)))
        docs.append(short)
    doc, h = np.concatenate(docs), mix(np.concatenate(hashes))
    order = np.lexsort((h, doc))
    doc, h = doc[order], h[order]
    new = np.ones(len(h), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (h[1:] != h[:-1])
    return doc[new], h[new]


def in_chunks(texts: list[str], max_chars: int = 1_000_000):
    """Slices of ``texts`` of about ``max_chars`` characters; a longer text is a slice of its own."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > max_chars:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)
