"""Fingerprints of documents from the content words that follow common words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sokvik.llm.common import table, text_of

#: Common words of English, German, French and Spanish; each is an anchor where a content word follows.
ANCHORS = (
    "a an and are as at be been but by for from had has have he her his i in is it its not of on or she that the their "
    "there they this to was we were which will with you "
    "auf aus bei das dem den der des die ein eine einem einen er es für ich im ist mit nicht sich sie sind und von wird zu "
    "au aux ce dans de des du elle en est et il je la le les mais ne ou par pas pour qui que sur un une "
    "al como con del el ella los las lo más no para pero por se ser su sus una y"
).split()

#: Documents that are put in order together to find each one's successor.
RANGE_DOCUMENTS = 1_000


def signature_set(words: Column) -> Column:
    """The distinct signatures of a text's words: an anchor and the next two content words.

    Only the last of several common words in a row is an anchor, and common words within a
    chain are skipped. A text without any anchor has a signature at every word.
    """
    def common(word: Column) -> Column:
        return word.isin(ANCHORS)

    def chains(kept: Column) -> Column:
        anchored = F.exists(kept, common)
        second = lambda i: F.when(common(F.get(kept, i + 2)), F.get(kept, i + 3)).otherwise(F.get(kept, i + 2))
        found = F.transform(kept, lambda word, i: F.when(common(word) | ~anchored, F.xxhash64(word, F.get(kept, i + 1), second(i))))
        return F.array_distinct(F.array_compact(found))

    kept = F.filter(words, lambda word, i: ~common(word) | ~F.coalesce(common(F.get(words, i + 1)), F.lit(True)))
    return F.get(F.transform(F.array(kept), chains), 0)


def words_of(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def with_signatures(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the signature set of a text column."""
    return df.withColumn("_words", words_of(F.col(text))).withColumn(name, signature_set(F.col("_words"))).drop("_words")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard likeness of two signature sets; two empty sets are alike."""
    shared = F.size(F.array_intersect(a, b))
    union = F.size(a) + F.size(b) - shared
    return F.when(union == 0, 1.0).otherwise(shared / union)


def fingerprint(signatures: Column) -> Column:
    """A signature set's number of signatures and a hash of them, the same for equal sets."""
    return F.concat_ws("-", F.size(signatures), F.lower(F.lpad(F.hex(F.xxhash64(F.sort_array(signatures))), 16, "0")))


def with_next(docs: DataFrame, columns: list[str], range_documents: int = RANGE_DOCUMENTS) -> DataFrame:
    """Add ``next_<column>`` from the document with the next larger id; the first follows the last.

    Ids are cut into ranges at ids that occur. The first document of a range is also put at
    the end of the range before it, so each range finds all its successors by itself.
    """
    count = docs.count()
    ranges = max(1, min(10_000, count // range_documents))
    cuts = sorted(set(docs.agg(F.percentile_approx("doc_id", [i / ranges for i in range(ranges)], 100 * ranges)).first()[0] or []))
    low = docs.agg(F.min("doc_id")).first()[0]
    cuts = [low, *(c for c in cuts if c > low)] if low is not None else [0]
    starts = F.array(*[F.lit(c).cast("long") for c in cuts])
    of = F.size(F.filter(starts, lambda start: start <= F.col("doc_id")))
    opening = F.array_contains(starts, F.col("doc_id"))
    before = F.when(of > 1, of - 1).otherwise(len(cuts))
    own = F.struct(of.alias("range"), F.lit(0).alias("guest"))
    guest = F.struct(before.alias("range"), F.lit(1).alias("guest"))
    placed = docs.withColumn("_at", F.explode(F.when(opening, F.array(own, guest)).otherwise(F.array(own))))
    order = Window.partitionBy("_at.range").orderBy("_at.guest", "doc_id", F.xxhash64("text"))
    return placed.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns}).where("_at.guest = 0").drop("_at")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document, and how they change when half of the text is replaced.

    The edited text ends with the beginning of the next document's text instead of its own
    second half. ``near_edited`` and ``near_next`` are the likeness of the document's signatures
    to those of the edited text and of the next document. A null text is an empty one, whose
    signature set is empty; two empty sets are alike.
    """
    texts = docs.select("doc_id", text_of(docs).alias("text"))
    pairs = with_next(with_signatures(texts, "text", "signatures"), ["text", "signatures"])
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    pairs = with_signatures(pairs.withColumn("edited", edited), "edited", "edited_signatures")
    return pairs.select(
        "doc_id", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("signatures")).alias("fingerprint"), fingerprint(F.col("edited_signatures")).alias("edited_fingerprint"),
        likeness(F.col("signatures"), F.col("edited_signatures")).alias("near_edited"),
        likeness(F.col("signatures"), F.col("next_signatures")).alias("near_next"))


def document_fingerprints(spark, base_dir: str) -> DataFrame:
    """Fingerprints of all documents, with their likeness to an edited copy and to the next document."""
    return edited_fingerprints(table(spark, base_dir, "documents"))
