"""Near-duplicate documents by SimHash fingerprints and BK-trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sokvik.llm.common import connected_components, settled, table, text_of

SHINGLE = 4
MAX_BITS = 4
SEED = 42
#: Blocks that must agree for a pair to meet in a shard; the other bits may hold the differences.
AGREEING = 2


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    from xxhash import xxh64_intdigest

    words = text.encode("utf-8", "replace").lower().split()  # of bytes: ASCII letters and white space only
    if not words:
        return 0
    if len(words) <= shingle:
        return xxh64_intdigest(b" ".join(words), SEED)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-shingle] + 1).tolist()]
    hashes = [xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle - 1:].tolist())]
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(0, dtype=np.int64) > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``(doc_id, fingerprint)`` of every document's whole text, the fingerprint as a signed long."""

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py(), shingle) for text in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), text_of(docs).alias("text")).mapInArrow(
        hash_texts, "doc_id long, fingerprint long")


class BKTree:
    """Fingerprints in a tree whose children are keyed by their distance to the parent."""

    def __init__(self, values: list[int]):
        self.root: list = [values[0], {}, None, True]  # value, children, parent, still present
        for value in values[1:]:
            node = self.root
            while True:
                distance = (node[0] ^ value).bit_count()
                child = node[1].get(distance)
                if child is None:
                    node[1][distance] = [value, {}, (node, distance), True]
                    break
                node = child

    def take(self, value: int, radius: int) -> list[int]:
        """Remove and return the values within ``radius``, following only edges that can lead to them."""
        found, gone, stack = [], [], [self.root]
        while stack:
            node = stack.pop()
            distance = (node[0] ^ value).bit_count()
            if distance <= radius and node[3]:
                node[3] = False
                found.append(node[0])
            if not node[3] and not node[1]:
                gone.append(node)
            stack.extend(child for edge, child in node[1].items() if abs(edge - distance) <= radius)
        for node in gone:  # cut empty branches, so that later searches don't enter them
            while node[2] and not node[3] and not node[1]:
                parent, edge = node[2]
                parent[1].pop(edge, None)
                node = parent
        return found


def shard_links(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect what is connected within one shard: one for each value but the first of a group.

    Each value found leaves the tree, so a dense group costs far less than all of its pairs.
    """
    tree = BKTree(values)
    for start in values:
        group = tree.take(start, 0)
        while group:
            at = group.pop()
            near = tree.take(at, radius)
            yield from ((start, value) for value in near)
            group += near


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(a, b)`` links whose connected groups are those of all distinct fingerprints within ``max_bits``.

    The 64 bits are cut into ``max_bits + 2`` blocks. Two fingerprints that differ in at most
    ``max_bits`` bits agree in at least two blocks, so they meet in the shard of those blocks.
    Shards are sorted together; each holds one BK-tree at a time.
    """
    blocks = max_bits + AGREEING
    bounds = [64 * i // blocks for i in range(blocks + 1)]
    value = F.col("fingerprint")
    block = [F.shiftrightunsigned(value, low).bitwiseAND(F.lit((1 << (high - low)) - 1)) for low, high in zip(bounds, bounds[1:])]
    shards = F.array(*[F.shiftleft(F.shiftleft(block[i], 24).bitwiseOR(block[j]), 8).bitwiseOR(F.lit(n))
                       for n, (i, j) in enumerate(combinations(range(blocks), AGREEING))])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(values: np.ndarray) -> list[tuple[int, int]]:
            return list(shard_links(np.unique(values).view(np.uint64).tolist(), max_bits))

        open_shard, waiting = None, []
        for batch in batches:
            shard, values, links = batch.column(0).to_numpy(), batch.column(1).to_numpy(), []
            if not len(shard):
                continue
            cuts = [0, *(np.flatnonzero(shard[1:] != shard[:-1]) + 1).tolist(), len(shard)]
            if open_shard is not None and shard[0] != open_shard:
                links += linked(np.concatenate(waiting)) if sum(map(len, waiting)) > 1 else []
                waiting = []
            for begin, end in zip(cuts, cuts[1:-1]):
                own = [*waiting, values[begin:end]]
                if end - begin > 1 or waiting:
                    links += linked(np.concatenate(own))
                waiting = []
            open_shard = shard[-1]
            waiting.append(values[cuts[-2]:].copy())
            yield _link_batch(links)
        if waiting:
            yield _link_batch(linked(np.concatenate(waiting)))

    met = prints.select("fingerprint").distinct().select(F.explode(shards).alias("shard"), "fingerprint")
    return met.repartition("shard").sortWithinPartitions("shard").mapInArrow(search, "a long, b long")


def _link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    ends = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and a
    component is named by its smallest id. The fingerprint is 16 hexadecimal digits. Null and
    empty texts have fingerprint 0 and are linked like any other; an empty table gives no rows.
    """
    prints = settled(fingerprints(docs, shingle))
    groups = connected_components(fingerprint_links(prints, max_bits))
    least = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    named = least.join(groups, least["fingerprint"] == groups["node"], "left").select(
        F.col("fingerprint").alias("_print"), "least", F.coalesce("component", "fingerprint").alias("_group"))
    named = settled(named)
    smallest = named.groupBy("_group").agg(F.min("least").alias("component_id"))
    of_print = named.join(smallest, "_group").select("_print", "component_id")
    return prints.join(of_print, prints["fingerprint"] == of_print["_print"]).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id, with all its columns.

    Only the ids to drop are joined to the texts. Of rows that repeat an id, one stays.
    """
    found = settled(near_duplicates(docs, shingle, max_bits))
    dropped = found.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    kept = docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
    repeated = settled(found.groupBy("doc_id").agg(F.count("*").alias("_n")).where("_n > 1").select("doc_id"))
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(once)


def simhash_duplicates(spark, base_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    return near_duplicates(table(spark, base_dir, "documents"))
