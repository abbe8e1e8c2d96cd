"""Near-duplicate groups by SimHash, with BK-trees to find fingerprints a few bits apart.

A text's shingles of ``shingle_words`` words are hashed to 64 bits, and a bit of the
fingerprint is set if more than half of the hashes have it. Documents link if their
fingerprints differ in at most ``radius`` bits; a group is what links connect.

Only distinct fingerprints are compared. They are dealt into shards: the 64 bits are cut
into blocks, and fingerprints that agree on some choice of blocks share a shard. Two that
differ in ``radius`` bits at most agree on all but ``radius`` blocks, so each link shows in
some shard. A shard's BK-tree keys each child by its Hamming distance to the parent, and a
search follows only edges within the radius of the distance just measured. The trees grow
with the corpus, so each is built and searched in the task that holds its shard instead of
being broadcast. A shard passes on one link per fingerprint, to the first of its local
group, and never all pairs of a group.

Defined results: letters A-Z count as lower case; a text with fewer words than a shingle is
one shingle; null, empty and blank texts have fingerprint 0 and link like any other. A group
is named by its smallest ``doc_id``; repeated rows fall into one group. An empty table gives
an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingkit.llm.common import steps, stored, texts_of
from ratingkit.plans.workspace import cut_lineage

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
# Expected fingerprints in a shard beyond which the bits are cut into more blocks.
SHARD_SIZE = 2_000
# Places in the trees that are visited in one vectorized step.
STEP_VISITS = 500_000


def fingerprints(texts: list[str], shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The 64-bit SimHash of each text."""
    hashes: list[int] = []
    ends = []
    digest = xxhash.xxh64_intdigest
    for text in texts:
        words = text.encode("utf-8", "surrogatepass").lower().split()
        if words:
            joined = b" ".join(words)
            stops = (np.cumsum([len(w) + 1 for w in words]) - 1).tolist()
            starts = [0, *(s + 1 for s in stops[: max(0, len(words) - shingle_words)])]
            hashes += [digest(joined[a:b], SEED) for a, b in zip(starts, stops[min(shingle_words, len(words)) - 1 :])]
        ends.append(len(hashes))
    sizes = np.diff([0, *ends])
    out = np.zeros(len(texts), dtype="<u8")
    some = np.flatnonzero(sizes)
    if len(some):
        bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts = np.add.reduceat(bits, (np.array(ends) - sizes)[some], axis=0, dtype=np.int64)
        out[some] = np.packbits(2 * counts > sizes[some, None], axis=1, bitorder="little").view("<u8").ravel()
    return out


class BkForest:
    """BK-trees over the fingerprints of many shards, built level by level.

    ``keys[i]`` is ``65 * parent + distance to the parent`` of node i. Nodes are numbered so
    that the keys ascend, and the children of a node at given distances are one slice.
    """

    def __init__(self, shards: np.ndarray, values: np.ndarray):
        rows = np.argsort(shards, kind="stable")
        group = shards[rows]
        order, keys, parents = [], [], 0
        root = None
        self.root = np.empty(len(values), dtype=np.int64)
        while len(rows):
            first = np.concatenate(([True], group[1:] != group[:-1]))
            node = parents + np.cumsum(first) - 1
            order.append(rows[first])
            if root is None:
                keys.append(np.full(int(first.sum()), -1))
                root = node
                self.root[rows] = node
            else:
                keys.append(group[first])
            head = rows[first][node - parents]
            parents += int(first.sum())
            rest = ~first
            rows, node, head = rows[rest], node[rest], head[rest]
            group = node * 65 + np.bitwise_count(values[rows] ^ values[head])
            by_group = np.argsort(group, kind="stable")
            rows, group = rows[by_group], group[by_group]
        self.rows = np.concatenate(order) if order else np.empty(0, np.int64)
        self.keys = np.concatenate(keys) if keys else np.empty(0, np.int64)
        self.values = values

    def links(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of rows of one shard within ``radius`` bits, each pair at least once, in bounded steps."""
        size = len(self.values)
        waiting = [(np.arange(s, min(size, s + STEP_VISITS)), None) for s in range(0, size, STEP_VISITS)]
        while waiting:
            query, node = waiting.pop()
            if node is None:
                node = self.root[query]
            distance = np.bitwise_count(self.values[query] ^ self.values[self.rows[node]]).astype(np.int64)
            near = (distance <= radius) & (self.rows[node] != query)
            if near.any():
                yield query[near], self.rows[node[near]]
            low = np.searchsorted(self.keys, node * 65 + np.maximum(distance - radius, 0))
            high = np.searchsorted(self.keys, node * 65 + np.minimum(distance + radius, 64), side="right")
            ends = np.cumsum(high - low)
            # Cut where the children would be too many for one step; a node has at most 65.
            cuts = np.unique(np.searchsorted(ends, np.arange(0, ends[-1] if len(ends) else 0, STEP_VISITS)))
            for a, b in zip(cuts, [*cuts[1:], len(query)]):
                n = (high - low)[a:b]
                if n.sum():
                    within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                    waiting.append((np.repeat(query[a:b], n), np.repeat(low[a:b], n) + within))


def local_groups(shards: np.ndarray, values: np.ndarray, radius: int) -> np.ndarray:
    """For each row, the first row of its shard that links connect it with."""
    label = np.arange(len(values))
    for a, b in BkForest(shards, values).links(radius):
        while True:
            x, y = label[a], label[b]
            apart = x != y
            if not apart.any():
                break
            np.minimum.at(label, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
            while (label != label[label]).any():
                label = label[label]
    return label


def _links(values: DataFrame, radius: int, n: int) -> DataFrame:
    """``a, b``: enough links between distinct fingerprints ``value`` to connect every group."""
    blocks = radius + 1
    while n / 2 ** (64 * (blocks - radius) / blocks) > SHARD_SIZE:
        blocks += 1
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum((1 << cuts[i + 1]) - (1 << cuts[i]) for i in some) for some in combinations(range(blocks), blocks - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    shard = F.explode(F.array(*(F.xxhash64(F.lit(i), F.col("value").bitwiseAND(F.lit(m))) for i, m in enumerate(signed))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in _ended(batches):
            if batch is not None:
                part = np.stack([c.to_numpy() for c in batch.columns])
                held = part if held is None else np.concatenate((held, part), axis=1)
                # The last shard may go on in the next batch.
                whole = int(np.searchsorted(held[0], held[0][-1])) if held.shape[1] else 0
            elif held is None:
                return
            else:
                whole = held.shape[1]
            own, held = held[:, :whole], held[:, whole:]
            label = local_groups(own[0], own[1].view(np.uint64), radius)
            tied = label != np.arange(len(label))
            yield pa.RecordBatch.from_arrays([pa.array(own[1][tied]), pa.array(own[1][label[tied]])], ["a", "b"])

    sharded = values.select(shard.alias("shard"), "value").repartition("shard").sortWithinPartitions("shard")
    return sharded.mapInArrow(search, "a bigint, b bigint")


def _ended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """The batches, then None."""
    yield from batches
    yield None


def connect(links: DataFrame) -> DataFrame:
    """``a, b``: each linked node with the smallest node of its component (large-star and small-star rounds).

    Each round ties the neighbours of a node to the smallest of them. Neighbours are never
    gathered: a node's smallest one is an aggregate, joined back to its links.
    """
    edges = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.min("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        smallest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(smallest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = cut_lineage(small.where("a <> b").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id, text_hash, fingerprint, component_id, root`` for each row of ``docs``.

    ``fingerprint`` has 16 hexadecimal digits; ``text_hash`` is ``xxhash64(text)``. ``root``, a
    fingerprint, identifies the group also where a ``doc_id`` is null or repeated.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        parts = [fingerprints(step, shingle_words) for step in steps(texts_of(texts))]
        return pa.array(np.concatenate(parts).view(np.int64) if parts else np.empty(0, np.int64))

    rows = stored(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), simhash("text").alias("value")), "simhash")
    values = rows.groupBy("value").agg(F.min("doc_id").alias("first_doc"))
    n = values.count()
    ties = connect(_links(values, radius, n))
    named = values.join(ties, values["value"] == ties["a"], "left").select(
        "value", "first_doc", F.coalesce("b", "value").alias("root")
    )
    named = cut_lineage(named)
    roots = named.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    groups = named.join(roots, "root").select("value", "component_id", "root")
    return rows.join(groups, "value").select(
        "doc_id", "text_hash", F.lpad(F.lower(F.hex("value")), 16, "0").alias("fingerprint"), "component_id", "root"
    )


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: that with the smallest ``doc_id``.

    Among rows that share this id, the one with the smallest text hash stays. Null ids come last.
    """
    groups = near_duplicates(docs, shingle_words, radius)
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    first = groups.groupBy("root").agg(F.min(order).alias("first")).select("first.*")
    d, f = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_hash")).alias("d"), first.alias("f")
    same = F.col("d.row.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.col("d.text_hash") == F.col("f.text_hash"))
    copies = Window.partitionBy("row.doc_id", "d.text_hash").orderBy("d.text_hash")
    kept = d.join(f, same).select("d.row", F.row_number().over(copies).alias("copy"))
    return kept.where("copy = 1").select("row.*")
