"""Link documents whose sets of word shingles have a high Jaccard similarity.

Equal sets are folded into one first. Sets are then compared inside blocks that share
a shingle, by a signature tree over each block (see ``signature_tree``):

1. Blocks by one min-hash. Most similar sets meet here; candidates are
   verified on the full sets, and links that already follow from others are skipped,
   so a block of near copies costs about one link a member.
2. Blocks by prefix shingles. In any fixed order of all shingles, similar sets are certain to
   share one of the first few of each, so what step 1 missed is found here. Rare shingles come
   first, so a passage that many documents share seldom makes a block. The smaller set of a pair
   needs only about half as many as the larger one. Only blocks that
   still hold several components are looked at, and one of those with the same members. In larger
   blocks, each set is first compared with its closest one alone, which joins most components;
   only then are all pairs compared that are still apart.

A block with very many sets is split among tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm import signature_tree
from hirelens.llm.components import connected_components
from hirelens.llm.shingles import in_chunks, mix, shingle_sets
from hirelens.llm.storage import materialise

SHINGLE = 3
PERCENT = 90
BLOCK_ROWS = 2000
HUBS = 16
LARGE = 128  # Larger sets also get a parity map, folded to FOLDED words for those of up to HUGE shingles.
HUGE = 2048
FOLDED = 16
SLOTS = 2**26
COUNTERS = 2**18

SUMMARY = ("doc_id bigint, n bigint, set_id bigint, key bigint, prefix array<bigint>, bitmap binary, "
           "parity binary")


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    for batch in batches:
        texts = [t or "" for t in batch.column("text").to_pylist()]
        for i, j in in_chunks(texts):
            yield batch.slice(i, j - i), texts[i:j]


def _set_ids(n: np.ndarray, scrambled: np.ndarray) -> np.ndarray:
    """An id for each set, from its size and the scrambled hashes of its shingles; 0 for empty sets."""
    full, ids = np.flatnonzero(n), np.zeros(len(n), np.uint64)
    if len(full):
        ids[full] = mix(np.add.reduceat(scrambled, (np.cumsum(n) - n)[full]) + n[full].astype(np.uint64))
    return ids


def _scramble(h: np.ndarray) -> np.ndarray:
    return mix(h ^ np.uint64(0x5851F42D4C957F2D))


def _counter_of(h: np.ndarray) -> np.ndarray:
    return (h >> np.uint64(20)).astype(np.int64) % COUNTERS


def _shingle_counts(docs: DataFrame, width: int) -> np.ndarray:
    """How many sets hold the shingles of each of a fixed number of counters."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for _, texts in _texts(batches):
            total += np.bincount(_counter_of(shingle_sets(texts, width)[1]), minlength=COUNTERS)
        yield from rows(total.reshape(256, -1), range(256))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.int64)
        yield from rows(sums.values(), sums.keys())

    def rows(counts, parts) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array(list(parts), pa.int32()), pa.array(
            [c.tobytes() for c in counts], pa.binary())], names=["part", "counts"])

    schema = "part int, counts binary"
    found = docs.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).collect()
    return np.concatenate([np.frombuffer(r.counts, np.int64) for r in sorted(found)]) if found else np.zeros(COUNTERS, np.int64)


def _folded(parity: np.ndarray) -> np.ndarray:
    """The parity map with fewer places that the same tokens give."""
    return np.bitwise_xor.reduce(parity.reshape(-1, FOLDED), axis=0)


def _summaries(width: int, percent: int, counts):
    """For each text: set size, an id of the set, its smallest hash, its prefix shingles and its bitmaps."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _texts(batches):
            doc, h = shingle_sets(texts, width)
            n = np.bincount(doc, minlength=len(texts))
            full = np.flatnonzero(n)
            start = (np.cumsum(n) - n)[full]
            other = _scramble(h)
            set_id = _set_ids(n, other)
            first = np.zeros(len(n), np.uint64)
            first[full] = h[start]
            size = np.where(n > 0, n + (-percent * n) // 100 + 1, 0)
            within = np.arange(len(h)) - np.repeat((np.cumsum(n) - n), n)
            rare_first = h[np.lexsort((h, counts.value[_counter_of(h)], doc))]
            prefix = rare_first[within < np.repeat(size, n)]
            maps = signature_tree.bitmaps(doc, other, len(n))
            parity = signature_tree.parity_maps(doc, other, len(n))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(n), pa.array(set_id.view(np.int64)),
                pa.array(first.view(np.int64)), _lists(prefix, size),
                pa.array([m.tobytes() for m in maps], pa.binary()),
                pa.array([b"" if k <= LARGE else (m if k > HUGE else _folded(m)).tobytes() for m, k in zip(parity, n)],
                         pa.binary())],
                names=["doc_id", "n", "set_id", "key", "prefix", "bitmap", "parity"])
    return run


def _marked(rows: DataFrame, slot: Column) -> np.ndarray:
    """A bit for each slot of a fixed number, set for the slots of ``rows``."""
    # The bitmap functions number bits from 1, in buckets of 32,768.
    slots = rows.select((slot + 1).alias("slot")).withColumn("bucket", F.bitmap_bucket_number("slot"))
    buckets = slots.repartition("bucket").groupBy("bucket").agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect()
    marked = np.zeros(SLOTS // 8, np.uint8)
    for row in buckets:
        marked[4096 * (row.bucket - 1):4096 * row.bucket] = np.frombuffer(row.bits, np.uint8)
    return marked


def _is_marked(marked: np.ndarray, slot: np.ndarray) -> np.ndarray:
    return (marked[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 > 0


def _slot() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS))


def _full_sets(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """``set_id`` and ``tokens`` of the documents with these ids, and of some more, without a shuffle of texts.

    A set that several documents have can come up once in each task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_marked(ids, _slot()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            slot = batch.column("slot").to_numpy()
            for _, texts in _texts([batch.filter(pa.array(_is_marked(shared.value, slot)))]):
                doc, h = shingle_sets(texts, width)
                n = np.bincount(doc, minlength=len(texts))
                ids = _set_ids(n, _scramble(h)).view(np.int64)
                new = [i not in seen and not seen.add(i) for i in ids.tolist()]
                yield pa.RecordBatch.from_arrays([pa.array(ids), _lists(h, n)], names=["set_id", "tokens"]).filter(pa.array(new, pa.bool_()))

    return docs.select(_slot().alias("slot"), "text").mapInArrow(run, "set_id bigint, tokens array<bigint>")


def _rows_of_blocks(sets: DataFrame, blocks: DataFrame) -> DataFrame:
    """``key``, ``set_id`` and ``members`` for each prefix shingle of ``sets`` that is the key of one of ``blocks``."""
    shared = sets.sparkSession.sparkContext.broadcast(_marked(blocks, F.col("key").bitwiseAND(SLOTS - 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefix = batch.column("prefix")
            keys = prefix.flatten().to_numpy()
            ids = np.repeat(batch.column("set_id").to_numpy(), np.diff(prefix.offsets.to_numpy()))
            found = _is_marked(shared.value, keys & (SLOTS - 1))
            yield pa.RecordBatch.from_arrays([pa.array(keys[found]), pa.array(ids[found])], names=["key", "set_id"])

    return sets.select("set_id", "prefix").mapInArrow(run, "key bigint, set_id bigint").join(blocks, "key")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole (key, part) blocks, whose rows arrive together, and where each block starts and ends."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([*held, batch])
        key, part = (table.column(c).to_numpy() for c in ("key", "part"))
        cuts = np.flatnonzero((key[1:] != key[:-1]) | (part[1:] != part[:-1])) + 1
        if len(cuts):
            yield table.slice(0, cuts[-1]), np.concatenate([[0], cuts])
            table = table.slice(cuts[-1])
        held = table.to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table, np.array([0, table.num_rows])


def _pairs(a: list, b: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _verified_links(percent: int):
    """From blocks whose rows carry full sets, each set with the smallest one it is joined to by links in its block."""
    def links_of(block: pa.Table) -> Iterator[tuple[int, int]]:
        tokens = block.column("tokens").combine_chunks()
        offsets, flat = tokens.offsets.to_numpy(), tokens.values.to_numpy().view(np.uint64)
        sizes = np.diff(offsets)
        order = np.argsort(sizes, kind="stable")
        sets = [flat[offsets[i]:offsets[i + 1]] for i in order]
        sizes, ids = sizes[order], block.column("set_id").to_numpy()[order]
        maps = signature_tree.bitmaps(np.repeat(np.arange(len(sets)), sizes), mix(np.concatenate(sets)), len(sets))
        group = np.arange(len(sets))
        for i, j in signature_tree.candidate_pairs(sizes, maps, percent):
            while len(i := i[apart := group[i] != group[j]]):
                j = j[apart]
                common = len(np.intersect1d(sets[i[0]], sets[j[0]], assume_unique=True))
                if 100 * common >= percent * (sizes[i[0]] + sizes[j[0]] - common):
                    group[group == group[j[0]]] = group[i[0]]
                i, j = i[1:], j[1:]
        least = ids.copy()
        np.minimum.at(least, group, ids)
        joined = np.flatnonzero(least[group] != ids)
        yield from zip(least[group[joined]], ids[joined])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in _blocks(batches):
            links = [link for i, j in zip(edges, edges[1:]) if j - i > 1 for link in links_of(table.slice(i, j - i))]
            if links:
                yield _pairs(*zip(*links))
    return run


def _possible_links(percent: int, closest: bool):
    """Pairs inside blocks that the bitmaps allow and that lie in different components.

    With ``closest``, each set gives only the pair whose maps differ least.
    """
    def allowed(edges: np.ndarray, n: np.ndarray, maps: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        lengths = np.diff(edges)
        small = np.flatnonzero(np.repeat(lengths <= signature_tree.LEAF, lengths))
        block = np.repeat(np.arange(len(lengths)), lengths)[small]
        for i, j in signature_tree.leaf_pairs(block, n[small], maps[small], percent):
            yield small[i], small[j]
        for k in np.flatnonzero(lengths > signature_tree.LEAF):
            order = edges[k] + np.argsort(n[edges[k]:edges[k + 1]], kind="stable")
            for i, j in signature_tree.candidate_pairs(n[order], maps[order], percent):
                yield order[i], order[j]

    def pairs_of(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
        return _pairs(np.minimum(a, b), np.maximum(a, b))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in _blocks(batches):
            n, ids, group = (table.column(c).to_numpy() for c in ("n", "set_id", "component"))
            maps = np.frombuffer(b"".join(table.column("bitmap").to_pylist()), np.uint64).reshape(len(n), -1)
            parity = [np.frombuffer(p, np.uint64) for p in table.column("parity").to_pylist()]
            folded = np.zeros((len(n), FOLDED), np.uint64)
            for r in np.flatnonzero(n > LARGE):
                folded[r] = _folded(parity[r])
            least_apart, partner = np.full(len(n), signature_tree.PARITY_BITS + 1), np.zeros(len(n), np.int64)
            for i, j in allowed(edges, n, maps):
                apart = group[i] != group[j]
                i, j = i[apart], j[apart]
                differ = np.bitwise_count(maps[i] ^ maps[j]).sum(axis=1, dtype=np.int64)
                for least in (LARGE, HUGE):
                    both = np.flatnonzero((n[i] > least) & (n[j] > least))
                    if len(both):
                        x, y = (folded[side[both]] if least == LARGE else np.stack([parity[r] for r in side[both]])
                                for side in (i, j))
                        differ[both] = np.bitwise_count(x ^ y).sum(axis=1, dtype=np.int64)
                        sizes = n[i[both]], n[j[both]]
                        far = differ[both] > sum(sizes) - 2 * signature_tree.needed_overlap(*sizes, percent)
                        i, j, differ = (np.delete(v, both[far]) for v in (i, j, differ))
                if not closest:
                    yield pairs_of(ids[i], ids[j])
                    continue
                for x, y in ((i, j), (j, i)):
                    order = np.lexsort((differ, x))
                    first = order[np.diff(x[order], prepend=-1) > 0]
                    first = first[differ[first] < least_apart[x[first]]]
                    least_apart[x[first]], partner[x[first]] = differ[first], y[first]
            if closest:
                i = np.flatnonzero(least_apart <= signature_tree.PARITY_BITS)
                yield pairs_of(ids[i], ids[partner[i]])
    return run


def _in_blocks(rows: DataFrame) -> DataFrame:
    """Rows (key, part, ...) sorted so that each task sees whole (key, part) blocks."""
    return rows.repartition("key", "part").sortWithinPartitions("key", "part")


def _hub_parts() -> Column:
    """The parts of a row's block that it goes to: one by its set, or all for a few sets that connect the parts."""
    parts = F.ceil(F.coalesce("members", F.lit(1)) / BLOCK_ROWS).cast("int")
    hub = F.pmod(F.xxhash64("set_id"), F.ceil(F.col("members") / HUBS)) == 0
    own = F.pmod(F.xxhash64("set_id", F.lit(1)), parts).cast("int")
    return F.when(hub, F.sequence(F.lit(0), parts - 1)).otherwise(F.array(own))


def _paired_parts() -> Column:
    """The same such that any two rows of a block meet: each pair of parts is a block of its own."""
    parts = F.ceil(F.col("members") / BLOCK_ROWS).cast("int")
    mine = F.pmod(F.xxhash64("set_id"), parts).cast("int")
    return F.transform(F.sequence(F.lit(0), parts - 1), lambda o: F.least(o, mine) * parts + F.greatest(o, mine))


def _similar(docs: DataFrame, sets: DataFrame, possible: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the ``possible`` pairs (a, b) of sets that are similar, by their full sets."""
    possible = materialise(possible.distinct(), "possible-links")
    ends = possible.select(F.col("a").alias("set_id")).unionByName(possible.select(F.col("b").alias("set_id"))).distinct()
    tokens = _full_sets(docs, ends.join(sets, "set_id"), width)
    tokens = materialise(tokens.join(ends, "set_id", "left_semi").dropDuplicates(["set_id"]), "possible-tokens")
    common = F.size(F.array_intersect("x.tokens", "y.tokens"))
    union = F.size("x.tokens") + F.size("y.tokens") - common
    return (possible.join(tokens.alias("x"), F.col("a") == F.col("x.set_id"))
            .join(tokens.alias("y"), F.col("b") == F.col("y.set_id"))
            .where(100 * common >= percent * union).select("a", "b"))


def jaccard_components(docs: DataFrame, width: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Return doc_id, n_shingles and component_id for every row of ``docs`` (doc_id, text).

    Two documents are linked when the Jaccard similarity of their sets of ``width``-word shingles
    is ``percent`` % or more. ``component_id`` is the smallest doc_id reachable over links. A NULL, empty
    or blank text has an empty set and is its own component. Repeated rows share a
    component. A NULL doc_id is never a component's id unless all its rows have none.
    Other columns are ignored, and an empty table gives an empty result. Texts are read whole.
    """
    docs = docs.select("doc_id", "text")
    counts = docs.sparkSession.sparkContext.broadcast(_shingle_counts(docs, width))
    summary = materialise(docs.mapInArrow(_summaries(width, percent, counts), SUMMARY), "set-summaries")
    sets = summary.where("n > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.min("key").alias("key"))

    shared = sets.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    member = materialise(sets.join(shared, "key"), "min-hash-blocks")
    # There is at most one such block for every BLOCK_ROWS sets. Written first, the list has a known size.
    large = materialise(member.where(F.col("members") > BLOCK_ROWS).select("key", "members").distinct(), "large-blocks")
    # The shingles of a set are in order, so the first is its min-hash.
    placed = (_full_sets(docs, member, width).withColumn("key", F.element_at("tokens", 1)).join(large, "key", "left")
              .select("set_id", "key", "tokens", F.explode(_hub_parts()).alias("part")))
    edges = _in_blocks(placed).mapInArrow(_verified_links(percent), "a bigint, b bigint")
    components = materialise(connected_components(edges), "set-components")

    grouped = (summary.where("n > 0").dropDuplicates(["set_id"])
               .join(components, F.col("set_id") == F.col("node"), "left")
               .select("set_id", "n", "prefix", "bitmap", "parity",
                       F.coalesce("component", "set_id").alias("component")))
    grouped = materialise(grouped, "set-prefixes")
    # The smaller of two similar sets has a shared shingle this early.
    early = F.col("n") - F.ceil(2 * percent * F.col("n") / (100 + percent)) + 1
    spread = (grouped.select("component", "n", "set_id", F.posexplode("prefix").alias("pos", "key"))
              .select("component", "set_id", "key", (F.col("pos") < early).alias("early")))
    # Documents that share a passage meet in a block for each of its shingles; one of these is enough.
    mixed = (spread.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi"),
                                       F.count("*").alias("members"), F.bit_xor("set_id").alias("mark"),
                                       F.bool_or("early").alias("early"))
             .where("early AND lo <> hi").groupBy("members", "mark", "lo", "hi").agg(F.min("key").alias("key"))
             .select("key", "members"))
    mixed = materialise(mixed, "mixed-blocks")
    placed = materialise(_rows_of_blocks(grouped, mixed), "block-rows")
    facts = grouped.select("set_id", "n", "bitmap", "parity")

    def possible(rows: DataFrame, parts: Column, components: DataFrame, closest: bool) -> DataFrame:
        rows = (rows.join(components, F.col("set_id") == F.col("node"), "left")
                .select("key", "set_id", "members", F.coalesce("component", "set_id").alias("component")))
        mixed = rows.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo <> hi")
        rows = rows.join(mixed, "key", "left_semi").select("key", "set_id", "component", F.explode(parts).alias("part"))
        return _in_blocks(rows.join(facts, "set_id")).mapInArrow(_possible_links(percent, closest), "a bigint, b bigint")

    def joined(components: DataFrame) -> DataFrame:
        return components.select(F.col("node").alias("a"), F.col("component").alias("b"))

    # Near copies that lie in several components would give a pair for any two of them. One link joins two
    # components, so in larger blocks each set first tries its closest one; what is still apart then is compared in full.
    near = possible(placed.where(F.col("members") > signature_tree.LEAF), _hub_parts(), components, closest=True)
    edges = joined(components).unionByName(_similar(docs, sets, near, width, percent))
    components = materialise(connected_components(edges), "set-components")
    rest = possible(placed, _paired_parts(), components, closest=False)
    components = connected_components(joined(components).unionByName(_similar(docs, sets, rest, width, percent)))

    named = (sets.join(components, F.col("set_id") == F.col("node"), "left")
             .select("set_id", "doc_id", F.coalesce("component", "set_id").alias("component")))
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    names = named.join(least, "component").select(F.col("set_id").alias("named"), "component_id")
    return (summary.select("doc_id", F.col("n").alias("n_shingles"), "set_id")
            .join(names, (F.col("set_id") == F.col("named")) & (F.col("n_shingles") > 0), "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def keep_one_per_component(docs: DataFrame, key: str, width: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document, the smallest ``key``, of each group of linked ones; rows without text stay.

    ``key`` names a bigint column that is different in every row and never NULL.
    """
    found = jaccard_components(docs.select(F.col(key).alias("doc_id"), "text"), width, percent)
    dropped = materialise(found.where("doc_id <> component_id").select(F.col("doc_id").alias("_dropped")).distinct(),
                          "near-duplicates")
    return docs.join(dropped, docs[key] == dropped["_dropped"], "left_anti")
