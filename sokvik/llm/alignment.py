"""Which tokens of two tokenizers cover the same text, and how often.

Most tokens have the same bytes in both vocabularies. An array from ids of the first to ids
of the second names these pairs, and they are counted in vectors as long as the vocabulary.
Only the other pairs are counted by a shuffle.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sokvik.llm.common import commonest, settled, stored, table
from sokvik.llm.packing import VOCABULARY, byte_tokenizer

PIECES = "piece_bpe_32k.model"
SPACE = "▁"
#: The pairs whose counts every task holds, commonest first; the counts of rarer ones are joined.
HELD = 1_000_000

DOCUMENT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
ALIGNED = f"{DOCUMENT}, pairs array<long>, times array<long>"


def byte_words(path: str) -> list[bytes]:
    """The bytes of every id of a file of BPE ranks."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(word) for word, rank in map(bytes.split, lines)}
    return [ranks.get(i, b"") for i in range(max(ranks) + 1)]


def piece_words(pieces) -> list[bytes]:
    """The bytes of every id of a sentencepiece model; control pieces have none."""
    def word(i: int) -> bytes:
        piece = pieces.id_to_piece(i)
        if pieces.is_byte(i):
            return bytes([int(piece[3:-1], 16)])
        return b"" if pieces.is_control(i) or pieces.is_unknown(i) else piece.replace(SPACE, " ").encode()

    return [word(i) for i in range(pieces.vocab_size())]


def identity_map(a_words: list[bytes], b_words: list[bytes]) -> np.ndarray:
    """For every id of the first vocabulary, the second's id with the same bytes, or -1."""
    ids = {word: i for i, word in reversed(list(enumerate(b_words))) if word}
    return np.array([ids.get(word, -1) for word in a_words], np.int64)


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the overlapping tokens of two splits of one text, and where groups end.

    ``a_ends`` and ``b_ends`` are the byte offsets at which tokens end. All offsets together cut
    the text into parts that each lie in one token of either split, so that each part is a link.
    """
    ends = np.zeros((2, int(a_ends[-1]) + 1), bool)
    ends[0, a_ends] = ends[1, b_ends] = True
    both = ends[:, np.flatnonzero(ends[0] | ends[1])]
    before = np.cumsum(both, 1) - both
    return before[0], before[1], both[0] & both[1]


def aligner(a_path: str, b_path: str) -> Callable[[str | None], tuple]:
    """A function from a text to its row of ``ALIGNED`` without the id."""
    import sentencepiece

    encode_a = byte_tokenizer(a_path)
    model = sentencepiece.SentencePieceProcessor(model_file=b_path)
    words = byte_words(a_path), piece_words(model)
    sizes = [np.array([len(word) for word in own], np.int64) for own in words]
    # Decimal ids with what follows them, first inside a side of a group and then at its end.
    names = [np.array([f"{i}," for i in range(len(own))] + [f"{i}{end}" for i in range(len(own))], object)
             for own, end in zip(words, "|;")]
    nothing = (0, 0, 0, 0, "", np.empty(0, np.int64), np.empty(0, np.int64))

    def align(text: str | None) -> tuple:
        if not text:
            return nothing
        whole = b" " + text.encode()
        a = np.frombuffer(encode_a(" " + text), np.uint32).astype(np.int64)
        b = np.array(model.encode(text, num_threads=1), np.int64)
        if any(b"".join(map(own.__getitem__, ids.tolist())) != whole for own, ids in zip(words, (a, b))):
            return nothing
        at_a, at_b, closing = overlaps(np.cumsum(sizes[0][a]), np.cumsum(sizes[1][b]))
        group = np.cumsum(closing) - closing
        parts = np.empty(len(a) + len(b), object)
        of_a, of_b = np.empty(len(a), np.int64), np.empty(len(b), np.int64)
        of_a[at_a], of_b[at_b] = group, group
        for own, ids, groups, others in ((0, a, of_a, of_b), (1, b, of_b, of_a)):
            last = np.append(groups[1:] != groups[:-1], True)
            place = np.arange(len(ids)) + np.searchsorted(others, groups, "right" if own else "left")
            parts[place] = names[own][ids + len(words[own]) * last]
        digest = hashlib.sha256("".join(parts.tolist())[:-1].encode()).hexdigest()
        pairs, times = np.unique(a[at_a] * len(words[1]) + b[at_b], return_counts=True)
        return len(a), len(b), int(closing.sum()), len(at_a), digest, pairs, times

    return align


def aligned_tokens(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Rows of ``ALIGNED``: counts, a digest of the groups, and the distinct links of every document.

    A link of ids ``a`` and ``b`` is the number ``a * size of the second vocabulary + b``.
    """

    def align_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(a_path, b_path)
        for batch in batches:
            found = [align(text.as_py()) for text in batch.column(1)]
            *numbers, digests, pairs, times = zip(*found) if found else [()] * 7
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(n, pa.int64()) for n in numbers], pa.array(digests, pa.string()), _lists(pairs), _lists(times)],
                [c.split()[0] for c in ALIGNED.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align_texts, ALIGNED)


def _lists(rows) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rows).astype(np.int64) if rows else [], pa.int64()))


def pair_counts(aligned: DataFrame, same: np.ndarray, width: int) -> DataFrame:
    """``(pair, n, best)``: how many links have a pair of ids, and whether none of its second id's has more.

    Pairs of ids with the same bytes are added up in one vector a task.
    """

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(same), np.int64)
        for batch in batches:
            pairs, times = (batch.column(i).flatten().to_numpy() for i in (0, 1))
            plain = same[pairs // width] == pairs % width
            np.add.at(counts, pairs[plain] // width, times[plain])
            rest, place = np.unique(pairs[~plain], return_inverse=True)
            sums = np.zeros(len(rest), np.int64)
            np.add.at(sums, place, times[~plain])
            yield pa.RecordBatch.from_arrays([pa.array(rest), pa.array(sums)], ["pair", "n"])
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used * width + same[used]), pa.array(counts[used])], ["pair", "n"])

    counts = aligned.select("pairs", "times").mapInArrow(tally, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = settled(counts.withColumn("b", F.col("pair") % width))
    most = counts.groupBy("b").agg(F.max("n").alias("most"))  # at most as many rows as the vocabulary has ids
    return counts.join(F.broadcast(most), "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def align_tokenizers(docs: DataFrame, a_path: str | None = None, b_path: str | None = None, held: int = HELD) -> DataFrame:
    """Align the tokens of every document under a byte-level BPE and a sentencepiece model.

    Tokens are linked where their byte ranges overlap, and groups end where tokens of both do.
    Returns ``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)``:
    ``count_sum`` adds up how often the pair of each link occurs in the whole corpus, and
    ``n_best`` counts the links whose pair is the commonest of its second id.

    Null and empty texts, and those that a tokenizer changes, have zeros and an empty digest.
    Rows that repeat an id are each aligned; an empty table gives no rows; other columns don't
    matter. The files default to those in the folder that ``TOKENIZER_DIR`` names.
    """
    import sentencepiece

    a_path = a_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    b_path = b_path or os.path.join(os.environ["TOKENIZER_DIR"], PIECES)
    b_words = piece_words(sentencepiece.SentencePieceProcessor(model_file=b_path))
    width = len(b_words)
    aligned, _ = stored(aligned_tokens(docs, a_path, b_path).withColumn("_row", F.monotonically_increasing_id()), "aligned-tokens")
    counts = settled(pair_counts(aligned, identity_map(byte_words(a_path), b_words), width))
    common = commonest(counts, held).toArrow().sort_by("pair")
    known, known_n, known_best = (np.append(common[c].to_numpy(), 0).astype(np.int64) for c in ("pair", "n", "best"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, times = (batch.column(c).flatten().to_numpy() for c in ("pairs", "times"))
            row = np.repeat(np.arange(batch.num_rows), np.diff(batch.column("pairs").offsets.to_numpy()))
            at = np.searchsorted(known[:-1], pairs)
            found = (known[at] == pairs) & (at < len(known) - 1)
            best, total = np.zeros((2, batch.num_rows), np.int64)
            np.add.at(best, row[found], times[found] * known_best[at[found]])
            np.add.at(total, row[found], times[found] * known_n[at[found]])
            rare = np.cumsum([0, *np.bincount(row[~found], minlength=batch.num_rows)]).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(rare), pa.array(v[~found])) for v in (pairs, times)]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(best), pa.array(total), *lists], names)

    kept = [c for c in aligned.columns if c not in ("pairs", "times")]
    names = [*kept, "best", "total", "pairs", "times"]
    scored = aligned.mapInArrow(score, f"{DOCUMENT}, _row long, best long, total long, pairs array<long>, times array<long>")
    rare = scored.select("_row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    rare = rare.select("_row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times")).join(counts, "pair")
    rare = rare.groupBy("_row").agg(F.sum(F.col("times") * F.col("n")).alias("_total"),
                                    F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("_best"))
    return scored.join(rare, "_row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        (F.col("best") + F.coalesce("_best", F.lit(0))).alias("n_best"),
        (F.col("total") + F.coalesce("_total", F.lit(0))).alias("count_sum"), "groups_sha256")


def tokenizer_alignment(spark, base_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers align in every document."""
    return align_tokenizers(table(spark, base_dir, "documents"))
