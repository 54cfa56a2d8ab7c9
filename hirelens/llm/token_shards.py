"""Write token sequences to shards in training order.

Texts are tokenised, joined with an end-of-text token and cut into sequences of one
length. A keyed Feistel permutation gives every sequence its slot in the global
training order. Range partitions of slots are then written as shards whose records all
have the same size, so a trainer reads sequentially and resumes at any slot:
shard ``slot // shard_size``, byte ``(slot % shard_size) * record_bytes``.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.storage import materialise, new_folder

SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# White space beside a space is split by its neighbours, so such texts can't be cut at spaces.
RAGGED = re.compile(r"^\s| \s|\s |\s$")
END, PAD = 50256, 65535


@dataclass
class ShardLayout:
    """Where the shards lie and how their records are laid out."""

    folder: str
    sequences: int
    length: int
    shard_size: int

    @property
    def record_bytes(self) -> int:
        return 2 * self.length + 1


def feistel_slots(index: np.ndarray, n: int, key: int, rounds: int = 4) -> np.ndarray:
    """Slot of each index under a keyed permutation of range(n).

    The network permutes the next even power of two. An image outside range(n) is put in
    again until it falls inside, which keeps the map one-to-one.
    """
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for r in range(rounds):
            f = (right + np.uint64((key * 0x9E3779B97F4A7C15 + r * 0xD1342543DE82EF95) % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
            f = (f ^ (f >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((f >> np.uint64(32)) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


class Tokenizer:
    """Byte-pair encoding of texts to 16-bit ids; pieces between spaces are remembered."""

    def __init__(self, ranks: bytes, remember: int = 500_000):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
        self._known: dict[str, bytes] = {}
        self._remember = remember

    def _plain(self, text: str) -> bytes:
        return np.array(self._encoding.encode_ordinary(text), np.uint16).tobytes()

    def encode(self, text: str) -> bytes:
        if RAGGED.search(text) or not text:
            return self._plain(text)
        first, *rest = text.split(" ")
        if len(self._known) > self._remember:
            self._known.clear()
        known, out = self._known, [self._plain(first)]
        for piece in rest:
            ids = known.get(piece)
            if ids is None:
                ids = known[piece] = self._plain(" " + piece)
            out.append(ids)
        return b"".join(out)


def _sequences(ranks: bytes, length: int):
    """Cut a partition's token stream into sequences; the last one is padded."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, squeeze = Tokenizer(ranks), zstandard.ZstdCompressor(level=1)
        part, end = TaskContext.get().partitionId(), np.uint16(END).tobytes()
        held, owners, position = bytearray(), [], 0

        def emit(last: bool) -> pa.RecordBatch:
            nonlocal held, owners, position
            rows = [held[i:i + 2 * length] for i in range(0, len(held) - (0 if last else 2 * length - 1), 2 * length)]
            ids, place = [], 0
            for k, row in enumerate(rows):
                stop, inside = (k + 1) * 2 * length, []
                while place < len(owners) and owners[place][0] < stop:
                    inside.append(owners[place][2])
                    if owners[place][1] > stop:
                        break
                    place += 1
                ids.append(inside)
            used = len(rows) * 2 * length
            batch = pa.RecordBatch.from_arrays([
                pa.array([part] * len(rows), pa.int32()), pa.array(range(position, position + len(rows)), pa.int64()),
                pa.array(ids, pa.list_(pa.int64())), pa.array([len(r) // 2 for r in rows], pa.int32()),
                pa.array([squeeze.compress(bytes(r.ljust(2 * length, b"\xff"))) for r in rows], pa.binary())],
                names=["part", "position", "doc_ids", "n_tokens", "tokens"])
            position += len(rows)
            held = held[used:]
            owners = [(a - used, b - used, i) for a, b, i in owners[place:] if b > used]
            return batch

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                if not text:
                    continue
                start = len(held)
                held += tokenizer.encode(text) + end
                owners.append((start, len(held), doc_id))
                if len(held) > 4_000_000:
                    yield emit(False)
        if held:
            yield emit(True)
    return run


def _slots(n: int, key: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = feistel_slots(batch.column("index").to_numpy(), n, key)
            yield pa.RecordBatch.from_arrays([pa.array(slots), *batch.columns[1:]], names=["slot", *batch.schema.names[1:]])
    return run


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    expand = zstandard.ZstdDecompressor()
    for batch in batches:
        raw = pa.array([expand.decompress(t) for t in batch.column("tokens").to_pylist()], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("shard"), raw], names=["shard", "value"])


def write_training_order(docs: DataFrame, ranks_path: str | None = None, length: int = 2048, key: int = 2024,
                         shard_size: int = 4096) -> tuple[DataFrame, ShardLayout]:
    """Write ``docs`` (doc_id, text) as token shards; return one row per sequence and the layout.

    Rows: slot, shard, byte_offset, n_tokens (without padding) and doc_ids, the documents whose
    tokens the sequence holds, in order. Every token is written once. NULL and empty texts have no tokens
    and are left out; a NULL doc_id stays NULL in the list; repeated rows are written
    as often as they come; other columns are ignored. An empty table writes no shard.

    ``ranks_path`` is a file of token ranks, by default byte_bpe_50k.tiktoken in TOKENIZER_DIR.
    """
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(ranks_path, "rb") as file:
        ranks = file.read()
    sequences = materialise(docs.select("doc_id", "text").mapInArrow(
        _sequences(ranks, length),
        "part int, position bigint, doc_ids array<bigint>, n_tokens int, tokens binary"), "token-sequences")
    # One row per input task, so this is small however long the corpus.
    counts = sorted((r["part"], r["n"]) for r in sequences.groupBy("part").agg(F.count("*").alias("n")).collect())
    total = sum(n for _, n in counts)
    starts = np.cumsum([0] + [n for _, n in counts]).tolist()
    offsets = docs.sparkSession.createDataFrame(
        [(part, start) for (part, _), start in zip(counts, starts)], "part int, start bigint")
    placed = (sequences.join(F.broadcast(offsets), "part")
              .select((F.col("start") + F.col("position")).alias("index"), "doc_ids", "n_tokens", "tokens"))
    shard = F.floor(F.col("slot") / shard_size).alias("shard")
    layout = ShardLayout(new_folder(docs.sparkSession, "token-shards"), total, length, shard_size)

    (placed.select("index", "tokens").mapInArrow(_slots(total, key), "slot bigint, tokens binary")
     .select(shard, "slot", "tokens").repartitionByRange("shard").sortWithinPartitions("shard", "slot")
     .select("shard", "tokens").mapInArrow(_unpack, "shard bigint, value binary")
     .select("shard", F.col("value").cast("string").alias("value"))
     .write.partitionBy("shard").text(layout.folder))

    index = placed.select("index", "n_tokens", "doc_ids").mapInArrow(
        _slots(total, key), "slot bigint, n_tokens int, doc_ids array<bigint>")
    return index.select("slot", shard, (F.col("slot") % shard_size * layout.record_bytes).alias("byte_offset"),
                        "n_tokens", "doc_ids"), layout


def read_training_order(spark: SparkSession, layout: ShardLayout, first_slot: int = 0) -> DataFrame:
    """``slot`` and ``tokens`` from ``first_slot`` on; earlier shards are not opened."""
    length, size, record = layout.length, layout.shard_size, layout.record_bytes

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch.column("shard").to_pylist(), batch.column("content").to_pylist()):
                skip = max(0, first_slot - shard * size)
                rows = np.frombuffer(content, np.uint8).reshape(-1, record)[skip:, :-1].copy().view("<u2")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(shard * size + skip, shard * size + skip + len(rows)), pa.int64()),
                     pa.array([r[r != PAD].tolist() for r in rows], pa.list_(pa.int32()))], names=["slot", "tokens"])

    files = spark.read.format("binaryFile").load(layout.folder).where(F.col("shard") >= first_slot // size)
    return files.select(F.col("shard").cast("bigint"), "content").mapInArrow(records, "slot bigint, tokens array<int>")
