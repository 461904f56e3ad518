"""A word bigram language model with interpolated modified Kneser-Ney smoothing.

Spark counts the bigrams by shards of their two words. Each shard is written as sorted arrays
of 64-bit hashes with the terms of the probability beside them, and scoring tasks map those
files into memory, so that no task holds the model itself.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sokvik.llm.common import id_remainder, remove_table, settled, table, text_of
from sokvik.session import scratch_path

HELD_OUT = (7, 2)
#: Text bytes whose bigrams one counting task gathers.
SHARD_BYTES = 16_000_000
#: Bytes hashed at once, and bytes of text counted or scored at once.
PIECE_BYTES, COUNTED_BYTES, SCORED_BYTES = 1 << 20, 12_000_000, 4_000_000

#: Files that a task keeps open, well below what a process may map.
OPEN_FILES = 4096

START, END = np.uint64(0x51ED270B9F1B2C35), np.uint64(0xA0761D6478BD642F)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES[65:91] = _BYTES[97:123]  # A-Z read as a-z
_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHasher:
    """Hashes all words of many texts at once, a piece of bytes at a time.

    A word's hash is a difference of running sums over its piece, shifted to the word's start by
    powers of an odd number, which has an inverse modulo 2^64.
    """

    def __init__(self, piece: int = PIECE_BYTES):
        self.piece = piece
        self._grow(piece)

    def _grow(self, n: int) -> None:
        inverse = np.uint64(pow(int(_ODD), -1, 1 << 64))
        self.up, self.down = (np.cumprod(np.full(n, base)) for base in (_ODD, inverse))

    def _words(self, raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes and starts of the words of a piece that ends with white space."""
        if len(raw) > len(self.up):
            self._grow(len(raw))
        white = _WHITE[raw]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[raw] * self.up[:len(raw)])])
        before = np.concatenate([np.ones(1, bool), white[:-1]])
        starts, ends = np.flatnonzero(before & ~white), np.flatnonzero(~before & white)
        return _mix((sums[ends] - sums[starts]) * self.down[starts]), starts

    def tokens(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """``(hashes, lengths)``: each text's words followed by its end, and their numbers."""
        data = [text.encode("utf-8", "replace") + b" " for text in texts]
        bounds = np.cumsum([len(d) for d in data])
        raw = np.frombuffer(b"".join(data), np.uint8)
        hashes, starts, at = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
        while at < len(raw):
            end = at + self.piece
            while end < len(raw) and not (white := _WHITE[raw[end - 1:end + self.piece]]).any():
                end += self.piece
            end = min(len(raw), end + int(white.argmax())) if end < len(raw) else len(raw)
            found, first = self._words(raw[at:end])
            hashes.append(found)
            starts.append(first + at)
            at = end
        after = np.searchsorted(np.concatenate(starts), bounds)
        return np.insert(np.concatenate(hashes), after, END), np.diff(after, prepend=0) + 1


def _groups(texts: pa.Array, size: int) -> Iterator[tuple[int, int, list[str]]]:
    """Cut a batch into runs of rows of about ``size`` bytes, so that memory depends on neither rows nor texts."""
    start, held = 0, 0
    rows: list[str] = []
    for i, text in enumerate(texts):
        rows.append(text.as_py())
        held += len(rows[-1])
        if held >= size or i == len(texts) - 1:
            yield start, i + 1, rows
            start, held, rows = i + 1, 0, []


def _pairs(tokens: np.ndarray, lengths: np.ndarray, start=START) -> np.ndarray:
    """The token before each token; a text's first one follows the start."""
    previous = np.concatenate([[start], tokens[:-1]])
    previous[np.cumsum(lengths)[:-1]] = start
    return previous


def _bigram(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return _mix(first * _ODD + second)


def _shard(words: np.ndarray, shards: int) -> np.ndarray:
    """An even cut of the range of hashes, ascending with them."""
    return (((words >> np.uint64(40)) * np.uint64(shards)) >> np.uint64(24)).astype(np.int64)


def _cell(first: np.ndarray, second: np.ndarray, side: int) -> np.ndarray:
    """A bigram's shard, from a grid of both words: a very common word meets the others in ``side`` shards."""
    return _shard(first, side) * side + _shard(second, side)


def _sum_by(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, and the sums of their values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[starts], *(np.add.reduceat(v[order], starts, dtype=np.int64) for v in values)


def _count_pairs(first: np.ndarray, second: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct pairs in order, and the sum of their counts."""
    order = np.lexsort((second, first))
    first, second = first[order], second[order]
    new = np.flatnonzero(np.concatenate([[True], (first[1:] != first[:-1]) | (second[1:] != second[:-1])]))
    return first[new], second[new], np.add.reduceat(counts[order], new, dtype=np.int64)


def discounts(counts: list[int]) -> np.ndarray:
    """The discounts of counts 1, 2 and 3 or more, from how many n-grams occur 1, 2, 3 and 4 times.

    Each is at least 0.1, so that very few n-grams still leave some mass for unseen words.
    """
    n1, n2, n3, n4 = (max(1, n) for n in counts)
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, 0.1, 0.1, 0.1], [0, 1, 2, 3])


def _write(path: str, **arrays: np.ndarray) -> None:
    """Write arrays as files of a folder that any file system may hold; a repeated task replaces them whole."""
    where, root = fs.FileSystem.from_uri(path)
    where.create_dir(root, recursive=True)
    for name, values in arrays.items():
        part = f"{root}/.{name}-{os.getpid()}"
        with where.open_output_stream(part) as out:
            out.write(memoryview(np.ascontiguousarray(values)).cast("B"))
        where.move(part, f"{root}/{name}")


def _map(path: str, kind: str) -> np.ndarray:
    """A file as an array in mapped memory; one from a remote store is fetched to an unnamed local file first."""
    where, root = fs.FileSystem.from_uri(path)
    if not where.get_file_info(root).size:
        return np.empty(0, kind)
    if isinstance(where, fs.LocalFileSystem):
        return np.memmap(root, kind, "r")
    local = tempfile.TemporaryFile()
    with where.open_input_stream(root) as source:
        while block := source.read(1 << 24):
            local.write(block)
    local.flush()
    return np.memmap(local, kind, "r")


BLOCK = "shard int, keys binary, counts binary"


def _count_bigrams(texts: DataFrame, side: int) -> DataFrame:
    """Blocks of distinct bigrams per batch and shard: two words' hashes each, and their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for _, _, rows in _groups(batch.column(0), COUNTED_BYTES):
                tokens, lengths = hasher.tokens(rows)
                first, second, counts = _count_pairs(_pairs(tokens, lengths), tokens, np.ones(len(tokens), np.int64))
                yield _blocks(_cell(first, second, side), np.stack([first, second], 1), counts)

    return texts.mapInArrow(count, BLOCK)


def _blocks(shard: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Rows that each hold one shard's share, column by column."""
    order = np.argsort(shard, kind="stable")
    shard, keys, counts = shard[order], keys[order], counts[order]
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(shard)) + 1, [len(shard)]]) if len(shard) else np.zeros(1, int)
    spans = list(zip(cuts.tolist(), cuts[1:].tolist()))
    return pa.RecordBatch.from_arrays([
        pa.array([int(shard[a]) for a, _ in spans], pa.int32()), pa.array([keys[a:b].T.tobytes() for a, b in spans], pa.binary()),
        pa.array([counts[a:b].astype(np.int64).T.tobytes() for a, b in spans], pa.binary())], ["shard", "keys", "counts"])


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list, list]]:
    """Gather the blocks of one shard after the other from rows that are sorted by shard."""
    at, keys, counts = None, [], []
    for batch in batches:
        for shard, k, c in zip(*(batch.column(i) for i in range(3))):
            if at is not None and shard.as_py() != at:
                yield at, keys, counts
                keys, counts = [], []
            at = shard.as_py()
            keys.append(np.frombuffer(k.as_buffer(), np.uint64))
            counts.append(np.frombuffer(c.as_buffer(), np.int64))
    if at is not None:
        yield at, keys, counts


def fit(texts: DataFrame, path: str, shard_bytes: int = SHARD_BYTES) -> dict:
    """Count ``text`` rows and write the model under ``path``; returns its totals.

    Files of shard ``s``: ``s/bigrams`` with their counts ``s/times``; and, by a shard of single
    words, ``s/words`` with ``s/seen`` (training count), ``s/after`` (how many different words it
    follows) and how many different words follow it once, twice and more often.
    """
    size = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    side = int(np.ceil(np.sqrt(size / shard_bytes))) or 1
    shards = side * side

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, keys, counts in _shards(batches):
            first, second, n = _count_pairs(*np.concatenate([k.reshape(2, -1) for k in keys], 1), np.concatenate(counts))
            key = _bigram(first, second)
            order = np.argsort(key)
            _write(f"{path}/{shard}", bigrams=key[order], times=n[order])
            none, once = np.zeros(len(n), np.int64), np.ones(len(n), np.int64)
            before = _sum_by(first, none, none, n == 1, n == 2, n > 2)
            behind = _sum_by(second, n, once, none, none, none)
            words, *kinds = (np.concatenate(both) for both in zip(before, behind))
            yield _blocks(_shard(words, shards), words, np.stack(kinds, 1))
            yield _blocks(np.array([-1]), np.bincount(np.minimum(n, 5), minlength=6)[None, 1:5].astype(np.uint64), np.zeros(1))

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, keys, counts in _shards(batches):
            if shard < 0:
                found = [*np.sum(keys, 0).tolist(), *[0] * 8]
            else:
                word, seen, after, once, twice, more = _sum_by(np.concatenate(keys), *np.concatenate([c.reshape(5, -1) for c in counts], 1))
                _write(f"{path}/{shard}", words=word, seen=seen, after=after, once=once, twice=twice, more=more)
                of_after = np.bincount(np.minimum(after, 5).astype(np.int64), minlength=6)[1:5]
                found = [0] * 4 + [int(v) for v in (*of_after, (after > 2).sum(), (seen > 0).sum(), seen.sum(), after.sum())]
            yield pa.RecordBatch.from_arrays([pa.array([v], pa.int64()) for v in found], totals)

    totals = [f"t{i}" for i in range(12)]
    pairs = _count_bigrams(texts, side).repartition(shards, "shard").sortWithinPartitions("shard").mapInArrow(gather, BLOCK)
    words = pairs.repartition(shards, "shard").sortWithinPartitions("shard").mapInArrow(combine, ", ".join(f"{t} long" for t in totals))
    summed = [v or 0 for v in words.agg(*[F.sum(t) for t in totals]).first()]
    more, vocabulary, tokens, continuations = summed[8:]
    unigram_d = discounts(summed[4:8])
    left = float(unigram_d[1:] @ [*summed[4:6], more]) / continuations if continuations else 1.0
    return {"side": side, "vocabulary": vocabulary, "tokens": tokens, "unseen": left / (vocabulary + 1),
            "continuations": max(1, continuations), "bigram_d": discounts(summed[:4]), "unigram_d": unigram_d}


class MappedModel:
    """The files of a fitted model, mapped when used; of many files, those unused for longest are closed."""

    def __init__(self, path: str, model: dict):
        self.path, self.model = path, model
        self._file = lru_cache(OPEN_FILES)(self._open)

    def _open(self, shard: int, name: str, kind: str) -> np.ndarray:
        where, root = fs.FileSystem.from_uri(f"{self.path}/{shard}/{name}")
        found = where.get_file_info(root).is_file
        return _map(f"{self.path}/{shard}/{name}", kind) if found else np.empty(0, kind)

    def _look_up(self, keys: np.ndarray, shard: np.ndarray, index: str, **columns: str) -> list[np.ndarray]:
        """Values of ``keys`` in each column, 0 where a key is missing; both arguments ascend by shard, then key."""
        out = [np.zeros(len(keys), kind) for kind in columns.values()]
        cuts = [0, *(np.flatnonzero(np.diff(shard)) + 1).tolist(), len(shard)]
        for a, b in zip(cuts, cuts[1:]):
            stored = self._file(int(shard[a]), index, "u8")
            if not len(stored):
                continue
            at = np.minimum(np.searchsorted(stored, keys[a:b]), len(stored) - 1)
            hit = np.flatnonzero(stored[at] == keys[a:b])
            for values, (name, kind) in zip(out, columns.items()):
                values[a + hit] = self._file(int(shard[a]), name, kind)[at[hit]]
        return out

    def score(self, tokens: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
        """``(known tokens, base score, model score)`` of each text."""
        starts = np.cumsum(lengths) - lengths
        model, held, side = self.model, self.model["bigram_d"], self.model["side"]
        word, of = np.unique(np.concatenate([[START], tokens]), return_inverse=True)
        seen, after, *kinds = self._look_up(word, _shard(word, side * side), "words", seen="i8", after="i8", once="i8", twice="i8", more="i8")
        context, of = _pairs(of[1:], lengths, of[0]), of[1:]
        unigram = (after - model["unigram_d"][np.minimum(after, 3)]) / model["continuations"] + model["unseen"]
        total = np.where(word == START, seen[word == END], seen)  # as many starts as ends, and each other word has a successor
        left = np.where(total > 0, held[1:] @ np.stack(kinds), 1.0) / np.maximum(total, 1)
        pair, example, pair_of = np.unique(_bigram(word[context], tokens), return_index=True, return_inverse=True)
        cell = _cell(word[context[example]], tokens[example], side)
        order = np.argsort(cell, kind="stable")
        times = np.empty(len(pair), np.int64)
        times[order], = self._look_up(pair[order], cell[order], "bigrams", times="i8")
        share = (times - held[np.minimum(times, 3)])[pair_of] / np.maximum(total, 1)[context]
        chance = np.log10(share + left[context] * unigram[of])
        base = np.log10((seen + 1) / (self.model["tokens"] + self.model["vocabulary"] + 1))
        return tuple(np.add.reduceat(v, starts) for v in ((seen > 0).astype(np.int64)[of], base[of], chance))


def score_texts(docs: DataFrame, path: str, model: dict) -> DataFrame:
    """``(doc_id, n_tokens, n_known, base_score, score)``: log10 probabilities of every whole text."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mapped, hasher = MappedModel(path, model), WordHasher()
        for batch in batches:
            for start, end, rows in _groups(batch.column(1), SCORED_BYTES):
                tokens, lengths = hasher.tokens(rows)
                columns = [batch.column(0)[start:end], *map(pa.array, (lengths, *mapped.score(tokens, lengths)))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return docs.select(F.col("doc_id").cast("long"), text_of(docs).alias("text")).mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def held_out_scores(docs: DataFrame, held_out: tuple[int, int] = HELD_OUT) -> DataFrame:
    """Fit the model on all documents but the held-out ones and score every document.

    Tokens are lower-cased words and one end for each text. ``base_score`` is an add-one
    unigram model over the same training tokens, ``score`` the bigram model. Perplexity is
    ``pow(10, -score / n_tokens)``. A null text is an empty one: its end alone. With no training
    rows every token is unknown. The model's files are removed once all scores are stored.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "language-model")
    path = path if ":" in path.split("/")[0] else f"file://{path}"
    path = path.replace("file:/", "file:///", 1) if path.startswith("file:/") and not path.startswith("file://") else path
    modulus, remainder = held_out
    out = F.coalesce(id_remainder(F.col("doc_id"), modulus) == remainder, F.lit(False))
    model = fit(docs.where(~out).select(text_of(docs).alias("text")), path)
    scored = settled(score_texts(docs, path, model))
    remove_table(spark, path)
    return scored.select("doc_id", out.alias("held_out"), "n_tokens", "n_known",
                         F.lit(model["tokens"]).cast("long").alias("train_tokens"), "base_score", "score")


def language_model_scores(spark, base_dir: str) -> DataFrame:
    """Log10 probabilities of every document under a model that has not seen the held-out ones."""
    return held_out_scores(table(spark, base_dir, "documents"))
