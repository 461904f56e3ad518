"""Remove passages that repeat across documents, found as spans of consecutive sentences."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sokvik.llm.common import settled, stored, table, text_of
from sokvik.operators.ingest import broadcast_if_small

#: Words that a span has at least; passages of 50 words and more hold such a span wherever they are pasted.
MIN_WORDS = 25
#: Spans found ``FREQUENT`` times in about ``SAMPLE_DOCUMENTS`` documents are dealt over ``PARTS`` parts each, so that a
#: passage of a third of all documents fills no single task. The sample decides where rows go, never which are found.
SAMPLE_DOCUMENTS, FREQUENT, PARTS = 5_000, 10, 1_000
#: Hashes of frequent spans, 8 bytes each, that are sent to every executor; more of them are joined by a shuffle.
BROADCAST_SPANS = 1_000_000

#: A word, or the end of a line. Full stops of Chinese and Japanese end a word without white space.
WORD = re.compile(r"[^\s\u3002\uff01\uff1f]+[\u3002\uff01\uff1f]?|[\u3002\uff01\uff1f\n]")
STOPS = frozenset(".!?,;:\u3002\uff01\uff1f")
#: A passage may be pasted into the middle of a sentence, whose ends then differ between documents. So texts are also cut
#: after every word with the smallest hash of any ``WINDOW`` words in a row: at least once in so many words, and at the
#: same places wherever the passage stands. 12 + 25 + 12 words thus always hold a span between two cuts.
WINDOW = 12
_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))


def _over_windows(values: np.ndarray, choose: np.ufunc) -> np.ndarray:
    """The minimum or maximum of each ``WINDOW`` values in a row."""
    width = 1
    while width < WINDOW:
        step = min(width, WINDOW - width)
        values = choose(values[:-step], values[step:])
        width += step
    return values


def cuts(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of a text's words, the numbers of words before each cut, and which cuts no line end made.

    The first cut is the text's start and the last one its end. Case makes no difference.
    """
    from xxhash import xxh64_intdigest

    words = WORD.findall(text.casefold())
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    stops = np.fromiter((w[-1] in STOPS for w in words), bool, len(words))
    is_word = hashes != np.uint64(xxh64_intdigest("\n"))
    line_ends = np.cumsum(is_word)[~is_word]
    hashes, stops = hashes[is_word], stops[is_word]
    n = len(hashes)
    if n >= WINDOW:
        least = np.pad(_over_windows(hashes, np.minimum), WINDOW - 1)
        stops |= _over_windows(least, np.maximum) == hashes
    steady = np.concatenate([[True], stops])
    steady[-1] = True
    every = steady.copy()
    every[line_ends] = True
    places = np.flatnonzero(every)
    return hashes, places, steady[places]


def sentences(text: str) -> list[str]:
    """Cut a text into sentences and parts of long ones; joined together they give the text again."""
    places = cuts(text)[1]
    starts = [m.start() for m in WORD.finditer(text) if m[0] != "\n"]
    bounds = [0, *(starts[i] for i in places[1:-1].tolist()), len(text)]
    return [text[a:b] for a, b in zip(bounds, bounds[1:])]


def spans(text: str, min_words: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(hash, first, last)`` of the shortest span of at least ``min_words`` from every sentence on.

    The shortest spans that end at every sentence are added, so that a repeated passage is covered
    up to its last sentence. Spans that disregard line ends are added too, as copies may have
    other lines. Case and the kind of white space make no difference.
    """
    hashes, places, steady = cuts(text)
    if len(hashes) < min_words:
        none = np.empty(0, np.int64)
        return none, none, none
    pairs, n = [], len(places)
    for cut in (np.arange(n), np.flatnonzero(steady)) if not steady.all() else (np.arange(n),):
        at = places[cut]
        last = np.searchsorted(at, at + min_words)
        first = np.searchsorted(at, at - min_words, "right") - 1
        ahead, behind = last < len(at), first >= 0
        pairs += [cut[ahead] * n + cut[last[ahead]], cut[first[behind]] * n + cut[behind]]
    start, end = np.divmod(np.unique(np.concatenate(pairs)), n)
    power = np.cumprod(np.full(len(hashes), _ODD))
    back = np.cumprod(np.full(len(hashes), _INVERSE))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * power)])
    mixed = (sums[places[end]] - sums[places[start]]) * back[places[start]]
    mixed = (mixed ^ (mixed >> np.uint64(31))) * _ODD
    return mixed.view(np.int64), start, end - 1


def repeated_spans(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``(doc_id, first, last)``: sentence ranges that an earlier document or place already has.

    The first place of a span is the one with the smallest id, then position. Where a span
    overlaps its own first place, as in a sentence said over and over, only the part after
    that is listed.
    """

    def hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [spans(text.as_py(), min_words) for text in batch.column(1)]
            lengths = [len(s[0]) for s in found]
            ids = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), lengths)
            hashes, first, last = (np.concatenate([s[i] for s in found]) if found else np.empty(0, np.int64) for i in range(3))
            yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(ids, pa.int64()), pa.array(first << 32 | last)],
                                             ["span", "doc_id", "place"])

    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), text_of(docs).alias("text"))
    schema = "span long, doc_id long, place long"  # first and last sentence in one number, as all spans are shuffled
    sample = texts.sample(min(1.0, SAMPLE_DOCUMENTS / max(1, texts.count())), seed=1)
    frequent = settled(sample.mapInArrow(hash_spans, schema).groupBy("span").count()
                       .where(F.col("count") >= FREQUENT).select(F.col("span").alias("_frequent")))
    found = texts.mapInArrow(hash_spans, schema).join(
        broadcast_if_small(frequent, BROADCAST_SPANS), F.col("span") == F.col("_frequent"), "left")
    part = F.when(F.col("_frequent").isNotNull(), F.pmod(F.xxhash64("doc_id", "place"), F.lit(PARTS)) + 1).otherwise(0)
    together = Window.partitionBy("span", "part")
    met = found.select("span", "doc_id", "place", part.cast("int").alias("part")).select(
        "*", F.count("*").over(together).alias("n"), F.min(F.struct("doc_id", "place")).over(together).alias("origin"))

    # A span in one part is settled there; the parts of a frequent one first agree on its first place.
    frequent_row = F.col("part") > 0
    met, _ = stored(met.where(frequent_row | ((F.col("n") > 1) & _is_later())).select(
        "span", "doc_id", "place", "origin", frequent_row.alias("parted")), "repeated-spans")
    origins = settled(met.where("parted").groupBy(F.col("span").alias("_span")).agg(F.min("origin").alias("_origin")))
    repeated = (met.join(broadcast_if_small(origins, BROADCAST_SPANS), F.col("span") == F.col("_span"), "left")
                .withColumn("origin", F.coalesce("_origin", "origin")).where(_is_later()))
    first = F.shiftright("place", 32)
    last, origin_last = (F.col(place).bitwiseAND(0xFFFFFFFF) for place in ("place", "origin.place"))
    after = F.when(F.col("doc_id") == F.col("origin.doc_id"), F.greatest(first, origin_last + 1)).otherwise(first)
    return repeated.select("doc_id", after.cast("int").alias("first"), last.cast("int").alias("last")).where("first <= last")


def _is_later() -> Column:
    """Whether a span stands at another place than its first one."""
    return (F.col("doc_id") != F.col("origin.doc_id")) | (F.col("place") > F.col("origin.place"))


def without_ranges(text: str, ranges: list) -> tuple[str, int]:
    """A text without the given ranges of sentences, and how many sentences were removed."""
    parts = sentences(text)
    change = np.zeros(len(parts) + 1, np.int64)
    for first, last in ranges:
        change[first] += 1
        change[last + 1] -= 1
    covered = np.cumsum(change)[:-1] > 0
    return "".join(p for p, c in zip(parts, covered.tolist()) if not c), int(covered.sum())


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Every document without the passages that occur earlier in the corpus.

    Keeps all rows and columns of ``docs``, changes ``text`` (and ``n_chars`` if there) and adds
    ``removed_sentences``. Texts without a repeated passage, null ones included, stay as they
    are. Rows that repeat an id count as one document. An empty table gives no rows.
    """
    ranges = repeated_spans(docs, min_words).groupBy(F.col("doc_id").alias("_doc")).agg(
        F.collect_set(F.struct("first", "last")).alias("_ranges"))

    @F.pandas_udf("text string, removed int")
    def cut(texts, found):
        import pandas as pd

        return pd.DataFrame([without_ranges(t, [(r["first"], r["last"]) for r in f]) if f is not None and t else (t, 0)
                             for t, f in zip(texts, found)], columns=["text", "removed"])

    joined = docs.join(ranges, docs["doc_id"] == ranges["_doc"], "left")
    done = joined.withColumn("_cut", cut("text", "_ranges"))
    columns = {"text": F.col("_cut.text")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(F.col("_cut.removed") > 0, F.length("_cut.text").cast("long")).otherwise(F.col("n_chars"))
    return done.withColumns(columns).select(*docs.columns, F.col("_cut.removed").alias("removed_sentences"))


def repeated_passages_removed(spark, base_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document already has."""
    return remove_repeated_passages(table(spark, base_dir, "documents"))
