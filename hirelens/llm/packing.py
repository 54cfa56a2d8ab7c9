"""Pack tokenised documents into sequences of one length by the sum-of-squares rule.

Documents are packed in the order they come. A piece longer than a window fills windows of its own; what
is left goes to the fill level that keeps the sum of squared counts of partly filled windows
smallest. Many windows of one level are thereby avoided, so a partner for almost every level
stays at hand. Only an array with one count per level is searched.

Each input partition packs its own documents. At its end, or when too many windows are
open, the emptiest windows are taken apart to fill the fullest, cutting pieces where needed. At most
one window per partition is left with padding.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.shingles import in_chunks
from hirelens.llm.token_shards import END, SPLIT

LENGTH = 2048
END_ID = 1
PIECES = ("sequence_id bigint, offset bigint, doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
          "ids binary")


def encoding(ranks: bytes) -> tiktoken.Encoding:
    """Byte-pair encoding by a file of token ranks; the end-of-text mark in a text is one token."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={"<|endoftext|>": END})


class Packer:
    """Open windows by fill level. Windows come out of ``full`` as lists of (doc, start, doc_tokens, ids)."""

    def __init__(self, length: int, max_open: int = 4096):
        self.length, self.max_open, self.open, self.full = length, max_open, 0, []
        self._windows: list[list[list[tuple]]] = [[] for _ in range(length)]
        # Partly filled windows per level. Full windows don't count; -0.5 makes the rule below hold for them.
        self._count = np.zeros(length + 1)
        self._count[length] = -0.5

    def level_for(self, size: int) -> int:
        """Level to put ``size`` tokens on; 0 opens a window. Of equal levels, the fullest."""
        top = self.length - size
        here, there = self._count[top:0:-1], self._count[self.length:size:-1]
        change = np.where(here > 0, there - here + 1, np.inf)
        if not top or change.min() > self._count[size] + 0.5:
            return 0
        return top - int(change.argmin())

    def add(self, doc: int, ids: bytes) -> None:
        total, width = len(ids) // 4, 4 * self.length
        whole = len(ids) - len(ids) % width
        for at in range(0, whole, width):
            self.full.append([(doc, at // 4, total, ids[at:at + width])])
        if whole < len(ids):
            self._place((doc, whole // 4, total, ids[whole:]))
            if self.open > self.max_open:
                self.close(last=False)

    def _place(self, piece: tuple) -> None:
        size = len(piece[3]) // 4
        level = self.level_for(size)
        window = []
        if level:
            window = self._windows[level].pop()
            self._count[level] -= 1
            self.open -= 1
        window.append(piece)
        self._store(window, level + size)

    def _store(self, window: list[tuple], level: int) -> None:
        if level == self.length:
            self.full.append(window)
        else:
            self._windows[level].append(window)
            self._count[level] += 1
            self.open += 1

    def close(self, last: bool = True) -> None:
        """Fill the fullest open windows with pieces of the emptiest; ``last`` also gives out the one left over."""
        left = [(4 * level, w) for level, windows in enumerate(self._windows) for w in windows]
        self._windows, self.open = [[] for _ in range(self.length)], 0
        self._count[:self.length] = 0
        low, high = 0, len(left) - 1
        while low < high:
            (spare, source), (used, target) = left[low], left[high]
            doc, start, total, ids = source.pop()
            moved = ids[-min(len(ids), 4 * self.length - used):]
            if len(moved) < len(ids):
                source.append((doc, start, total, ids[:-len(moved)]))
            target.append((doc, start + (len(ids) - len(moved)) // 4, total, moved))
            left[low], left[high] = (spare - len(moved), source), (used + len(moved), target)
            if used + len(moved) == 4 * self.length:
                self.full.append(target)
                high -= 1
            low += not source
        if low == high:
            used, window = left[low]
            if last:
                self.full.append(window)
            else:
                self._store(window, used // 4)


def _pack(ranks: bytes, length: int, end_id: int):
    end = np.uint32(end_id).tobytes()

    def rows(windows: list[list[tuple]], first: int) -> pa.RecordBatch:
        flat = [(first + k, *piece) for k, window in enumerate(windows) for piece in window]
        sequence, doc, start, total, ids = zip(*flat)
        sizes = np.array([len(x) // 4 for x in ids])
        before, sequence = np.cumsum(sizes) - sizes, np.array(sequence)
        begins = np.searchsorted(sequence, sequence)
        return pa.RecordBatch.from_arrays([
            pa.array(sequence), pa.array(before - before[begins]), pa.array(doc, pa.int64()), pa.array(start, pa.int64()),
            pa.array(sizes), pa.array(total, pa.int64()), pa.array(ids, pa.binary())],
            names=["sequence_id", "offset", "doc_id", "start", "length", "doc_tokens", "ids"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = encoding(ranks).encode_to_numpy, Packer(length)
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            docs, texts = batch.column("doc_id").to_pylist(), [t or "" for t in batch.column("text").to_pylist()]
            for i, j in in_chunks(texts):
                for doc, text in zip(docs[i:j], texts[i:j]):
                    packer.add(doc, encode(text, allowed_special="all").astype("<u4").tobytes() + end)
                if packer.full:
                    yield rows(packer.full, number)
                    number += len(packer.full)
                    packer.full = []
        packer.close()
        if packer.full:
            yield rows(packer.full, number)
    return run


def pack_documents(docs: DataFrame, ranks_path: str | None = None, length: int = LENGTH,
                   end_id: int = END_ID) -> DataFrame:
    """Pack every row of ``docs`` (doc_id, text) into sequences of at most ``length`` tokens.

    Returns one row per piece: sequence_id and offset say where it lies, start and length which of
    its document's doc_tokens tokens it holds, and ids are these tokens as little-endian unsigned 32-bit
    integers. ``end_id`` follows each document, so a NULL or empty text is one token.
    A NULL doc_id stays NULL, repeated rows are packed each, other columns are ignored, and an empty
    table gives no rows. Write the result before using it twice if the order of ``docs`` can change.

    ``ranks_path`` is a file of token ranks, by default byte_bpe_50k.tiktoken in TOKENIZER_DIR.
    """
    with open(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        _pack(ranks, length, end_id), PIECES)


def padded_sequences(pieces: DataFrame, length: int = LENGTH, pad_id: int = 0) -> DataFrame:
    """``sequence_id``, ``n_tokens`` and ``tokens`` (``length`` ids, padded with ``pad_id``) of each packed sequence."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.frombuffer(b"".join(p["ids"] for p in r), np.uint32) for r in batch.column("parts").to_pylist()]
            padded = [np.pad(r, (0, length - len(r)), constant_values=pad_id).astype(np.int32) for r in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column("sequence_id"), pa.array([len(r) for r in rows], pa.int32()),
                 pa.array(padded, pa.list_(pa.int32()))], names=["sequence_id", "n_tokens", "tokens"])

    # A sequence has at most `length` pieces, so its list is bounded.
    whole = pieces.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    return whole.mapInArrow(join, "sequence_id bigint, n_tokens int, tokens array<int>")
