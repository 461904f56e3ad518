"""Pack tokenised documents into few sequences of one length.

Only the number of pieces of each length matters for a good packing, and there are at most as
many lengths as tokens in a sequence. So Spark tokenises and counts, the plan is made from
that bounded histogram, and Spark numbers the pieces of each length and looks their places up.
"""

from __future__ import annotations

import base64
import os
import zlib
from array import array
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sokvik.llm.common import ROWS_PER_RANGE, settled, table, text_of

CAPACITY = 2048
END_ID = 0
#: Pieces shorter than this are not configured but fill the gaps that the others leave.
SMALL = 256
#: Equal-cardinality groups that the larger lengths are rounded up within.
GROUPS = 1024

VOCABULARY = "byte_bpe_50k.tiktoken"
#: How the vocabulary's texts are split before merging; possessive, as no part ever gives back.
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def byte_tokenizer(path: str) -> Callable[[str], bytes]:
    """Byte-level BPE of whole texts, as the bytes of 32-bit ids; ``path`` is a file of ranks."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
    encode = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    return lambda text: array("I", encode(text)).tobytes()


def cut_pieces(length: int, capacity: int) -> list[tuple[int, int]]:
    """``(start, length)`` of a document's pieces; all but the first are full."""
    first = length % capacity or min(length, capacity)
    return [(0, first), *((at, capacity) for at in range(first, length, capacity))]


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """The pieces of every document: its token ids and an end id, cut where they exceed ``capacity``."""
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize = byte_tokenizer(vocabulary)
        for batch in batches:
            out: tuple[list, ...] = ([], [], [], [], [])
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = tokenize(text.as_py()) + end
                for piece, (start, length) in enumerate(cut_pieces(len(ids) // 4, capacity)):
                    crc = zlib.crc32(ids[4 * start: 4 * (start + length)])
                    for column, value in zip(out, (doc_id, piece, start, length, crc)):
                        column.append(value)
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, types)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), text_of(docs).alias("text")).mapInArrow(encode, PIECES)


class Lengths:
    """Pieces by length, longest first, taken in runs of equal length."""

    def __init__(self, runs: list[tuple[int, int, int]]):
        self.runs = runs[::-1]  # (length, first rank, pieces); the next run is last
        self.left = sum(n for _, _, n in runs)

    def take(self, n: int) -> list[tuple[int, int, int]]:
        self.left -= n
        out = []
        while n:
            length, rank, have = self.runs.pop()
            if have > n:
                self.runs.append((length, rank + n, have - n))
                have = n
            out.append((length, rank, have))
            n -= have
        return out


def _equal_groups(counts: dict[int, int], groups: int) -> tuple[list[int], list[Lengths]]:
    """Cut lengths, longest first, into groups of equal cardinality, each with its largest length."""
    total, sizes, out, runs, have = sum(counts.values()), [], [], [], 0
    each = -(-total // groups) if total else 1
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            n = min(left, each - have)
            runs.append((length, rank, n))
            rank, left, have = rank + n, left - n, have + n
            if have == each:
                sizes.append(runs[0][0])
                out.append(Lengths(runs))
                runs, have = [], 0
    if runs:
        sizes.append(runs[0][0])
        out.append(Lengths(runs))
    return sizes, out


def _fullest(sizes: list[int], left: list[int], first: int, capacity: int) -> dict[int, int]:
    """The configuration with one piece of group ``first`` that fills a sequence best.

    A subset sum over the later groups, each used as often as it has pieces; bit ``s`` of a
    mask tells that ``s`` tokens can be filled.
    """
    room = capacity - sizes[first]
    keep, reach, steps = (1 << (room + 1)) - 1, 1, []
    for g in range(first, len(sizes)):
        most = min(left[g] - (g == first), room // sizes[g])
        for _ in range(most):
            grown = (reach | reach << sizes[g]) & keep
            if grown == reach:
                break
            steps.append((g, reach))
            reach = grown
        if reach >> room:
            break
    filled, chosen = reach.bit_length() - 1, defaultdict(int, {first: 1})
    for g, before in reversed(steps):
        if not before >> filled & 1:
            chosen[g] += 1
            filled -= sizes[g]
    return chosen


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY, small: int = SMALL,
                 groups: int = GROUPS) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length, as ``(length, rank, n, sequence, offset)``.

    Pieces ``rank`` to ``rank + n - 1`` of a length go to ``n`` consecutive sequences at the same
    offset. Large lengths are rounded up to the largest of their equal-cardinality group; the
    fullest configuration of a few such sizes is used as often as its groups allow, then the
    next one. Real lengths replace the rounded ones, and small pieces, longest first, go into
    the narrowest gap that holds them. The work depends on the number of lengths, not of pieces.
    """
    places, gaps, sequence = [], defaultdict(list), 0
    sizes, waiting = _equal_groups({k: n for k, n in counts.items() if k >= small and n}, groups)
    first = 0
    while first < len(sizes):
        if not waiting[first].left:
            first += 1
            continue
        chosen = _fullest(sizes, [w.left for w in waiting], first, capacity)
        times = min(waiting[g].left // k for g, k in chosen.items())
        slots = [waiting[g].take(times) for g, k in sorted(chosen.items()) for _ in range(k)]
        starts = sorted({at for slot in slots for at in np.cumsum([0] + [n for _, _, n in slot]).tolist()})
        at = [[i, 0] for i in [0] * len(slots)]
        for begin, end in zip(starts, starts[1:]):
            offset, n = 0, end - begin
            for slot, position in zip(slots, at):
                length, rank, have = slot[position[0]]
                places.append((length, rank + position[1], n, sequence + begin, offset))
                offset += length
                position[1] += n
                if position[1] == have:
                    position[:] = [position[0] + 1, 0]
            gaps[capacity - offset].append((sequence + begin, n))
        sequence += times
    open_gaps = sorted(g for g in gaps if g)
    for length in sorted((k for k, n in counts.items() if k < small and n), reverse=True):
        rank, left = 0, counts[length]
        while left:
            i = bisect_left(open_gaps, length)
            if i == len(open_gaps):
                n = -(-left // (capacity // length))  # new sequences, filled up by the next steps
                gap, start = capacity, sequence
                sequence += n
            else:
                gap = open_gaps[i]
                start, n = gaps[gap].pop()
            used = min(n, left)
            places.append((length, rank, used, start, capacity - gap))
            rank, left = rank + used, left - used
            for rest, begin, count in ((gap, start + used, n - used), (gap - length, start, used)):
                if count and rest:
                    if not gaps[rest] and rest not in open_gaps:
                        open_gaps.insert(bisect_left(open_gaps, rest), rest)
                    gaps[rest].append((begin, count))
            if gap in open_gaps and not gaps[gap]:
                open_gaps.remove(gap)
    return places


def pack(pieces: DataFrame, capacity: int = CAPACITY, small: int = SMALL, groups: int = GROUPS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Equal lengths are interchangeable: each length's pieces are numbered over hash ranges, so
    that a very common length is spread over many tasks.
    """
    by_length = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = sorted(plan_packing(by_length, capacity, small, groups))
    width = 1 << 44  # one number for a length and a rank within it
    starts = np.array([length * width + rank for length, rank, *_ in places], np.int64)
    target = np.array([(rank, sequence, offset) for _, rank, _, sequence, offset in places], np.int64).reshape(-1, 3)

    parts = max(1, sum(by_length.values()) // ROWS_PER_RANGE)
    parted = pieces.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parted.groupBy("length", "_part").agg(F.count("*").alias("_n")).select(
        F.col("length").alias("_length"), F.col("_part").alias("_at"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    own = Window.partitionBy("length", "_part").orderBy("doc_id", "piece", "ids_crc32")
    numbered = parted.withColumn("_row", F.row_number().over(own) - 1)
    numbered = numbered.join(offsets, (F.col("length") == F.col("_length")) & (F.col("_part") == F.col("_at")))

    names = pieces.columns

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("_rank").to_numpy()
            at = target[np.searchsorted(starts, batch.column("length").to_numpy() * width + rank, "right") - 1]
            kept = [batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(at[:, 1] + rank - at[:, 0]), pa.array(at[:, 2])],
                                             [*names, "sequence_id", "offset"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes) + ", sequence_id long, offset long"
    ranked = numbered.select(*pieces.columns, (F.col("_before") + F.col("_row")).alias("_rank"))
    return ranked.mapInArrow(locate, schema)


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise documents and pack them into as few sequences as the plan finds.

    Returns ``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)``. A null or empty
    text is a piece with the end id alone; rows that repeat an id are packed each for itself;
    an empty table gives no rows. ``vocabulary`` is a file of BPE ranks, by default the
    50,000-word one in the folder that ``TOKENIZER_DIR`` names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack(settled(token_pieces(docs, vocabulary, capacity)), capacity)


def packed_documents(spark, base_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    return pack_documents(table(spark, base_dir, "documents"))
