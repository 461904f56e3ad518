"""The positional full-text index as plain DataFrames.

An index is three tables derived from the stored documents:

- ``docs``: search documents (``to_search_documents``), keyed by ``id``;
- ``postings``: ``term, field, id, tf, dl, positions`` with one row per term, field and document;
- ``stats``: ``field, term, df, n_docs, avg_dl``, the ranking statistics per field and term.

Texts are cut into tokens by built-in expressions inside the JVM, once per text. An Arrow helper stems
each distinct token of a batch once and groups a document's occurrences of a term in the task that
analyses it, so only finished postings are shuffled. Written postings are range-partitioned and sorted on ``term`` so a term
lookup reads few files and row groups.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sokvik.functions import analysis as A
from sokvik.functions import text as X

# Searchable text fields of a search document and their query-time boosts.
TEXT_FIELDS = ("id_year_number", "title", "full_text")
FIELD_BOOSTS = {"id_year_number": 2.0, "title": 3.0, "full_text": 1.0}

# Keyword and integer fields of a search document, matched by exact value.
KEYWORD_FIELDS = ("number", "url", "urn", "type", "related_id", "year_number_sort", "title_sort")

SEARCH_DOC_COLUMNS = [
    "id", "year", "number", "id_year_number", "year_number_sort", "title", "title_sort",
    "url", "urn", "full_text", "type", "related_id",
]

POSTINGS_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("tf", T.IntegerType()),
    T.StructField("dl", T.IntegerType()),
    T.StructField("positions", T.ArrayType(T.IntegerType())),
])


def year_number_key(docs: DataFrame) -> DataFrame:
    """``(id, year_number_sort)`` for every stored document."""
    return docs.select("id", X.year_number_key_col(F.col("year"), F.col("number")).alias("year_number_sort"))


def to_search_documents(docs: DataFrame) -> DataFrame:
    """Project stored documents to search documents with the composite identifier and sort keys."""
    return docs.select(
        "id", "year", "number",
        X.id_year_number_col(F.col("id"), F.col("year"), F.col("number")).alias("id_year_number"),
        X.year_number_key_col(F.col("year"), F.col("number")).alias("year_number_sort"),
        "title",
        F.col("title").alias("title_sort"),
        "url", "urn", "full_text", "type", "related_id",
    )


def _field_rows(search_docs: DataFrame, fields=TEXT_FIELDS) -> DataFrame:
    """One row per (document, text field): ``id, field, value``; no shuffle."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in fields
    ]))
    return search_docs.select("id", stacked.alias("f")).select("id", "f.field", "f.value")


def tokenize(search_docs: DataFrame, fields=TEXT_FIELDS) -> DataFrame:
    """Lower-cased word tokens with positions: ``id, field, pos, token``."""
    rows = _field_rows(search_docs, fields)
    return rows.select("id", "field", F.posexplode(A.lower_tokens(F.col("value"))).alias("pos", "token"))


def remove_stopwords(tokens: DataFrame, words=None) -> DataFrame:
    """Drop stop words; positions of the remaining tokens are kept, so gaps remain."""
    words = list(A.swedish_stop_words() if words is None else words)
    return tokens.where(~F.col("token").isin(words))


def stem_vocabulary(tokens: DataFrame) -> DataFrame:
    """``token, stem`` for every distinct token."""
    return tokens.select("token").distinct().select("token", A.swedish_stem(F.col("token")).alias("stem"))


def _partitions(spark: SparkSession) -> int:
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)


def by_id(search_docs: DataFrame, n: int) -> DataFrame:
    """Search documents range-partitioned and sorted by ``id``: the layout of a documents table.

    Each written file then covers one id range with sorted row groups, so fetching a page's
    bodies by ``id IN (...)`` reads only the row groups holding those ids.
    """
    return search_docs.repartitionByRange(n, "id").sortWithinPartitions("id")


# Tokens that are grouped at a time; a longer text is grouped whole.
TOKENS_AT_ONCE = 1 << 20


def _token_runs(batch: pa.RecordBatch):
    """The rows of ``batch`` in slices of at most ``TOKENS_AT_ONCE`` tokens, or of one row."""
    ends, start = np.cumsum(pc.list_value_length(batch.column("toks")).to_numpy()), 0
    while start < len(ends):
        seen = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, seen + TOKENS_AT_ONCE, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def _grouped_tokens(rows: pa.RecordBatch, analyzer: str) -> pa.RecordBatch:
    """Postings of rows of ``id, field, toks``: each row's positions of each term, stop words dropped."""
    sizes = pc.list_value_length(rows.column("toks")).to_numpy().astype(np.int64)
    encoded = rows.column("toks").flatten().dictionary_encode()
    words, token = encoded.dictionary, encoded.indices.to_numpy()
    stop = pc.is_in(words, pa.array(A.stop_words(analyzer), pa.string())).to_numpy(zero_copy_only=False)
    terms = A.terms_of_array(words, analyzer).dictionary_encode()
    row = np.repeat(np.arange(len(sizes)), sizes)
    pos = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    kept = ~stop[token]
    row, pos, term = row[kept], pos[kept], terms.indices.to_numpy()[token[kept]]
    dl = np.bincount(row, minlength=len(sizes))
    order = np.lexsort((term, row))  # stable, so positions stay in order
    row, pos, term = row[order], pos[order], term[order]
    first = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(term, prepend=-1) != 0))
    bounds = np.append(first, len(row)).astype(np.int32)
    at = pa.array(row[first])
    return pa.RecordBatch.from_arrays([
        terms.dictionary.take(pa.array(term[first])), rows.column("field").take(at), rows.column("id").take(at),
        pa.array(np.diff(bounds)), pa.array(dl[row[first]].astype(np.int32)),
        pa.ListArray.from_arrays(pa.array(bounds), pa.array(pos.astype(np.int32)))], names=POSTINGS_SCHEMA.names)


# Documents whose postings show where to cut the postings of all documents into files of like size.
CUT_DOCUMENTS = 2000


def term_cuts(search_docs: DataFrame, n: int, analyzer: str = "swedish") -> list[tuple[str, str]]:
    """The first ``(term, id)`` of each of about ``n`` ranges with equally many postings.

    They are taken from a share of the documents. The cuts only balance the ranges: every posting has one.
    """
    share = max(search_docs.count() // CUT_DOCUMENTS, 1)
    some = search_docs.where(F.pmod(F.xxhash64("id"), F.lit(share)) == 0)
    ranges = document_postings(some, analyzer=analyzer).select("term", "id").repartitionByRange(n, "term", "id")
    firsts = ranges.groupBy(F.spark_partition_id()).agg(F.min(F.struct("term", "id")).alias("first")).select("first.*")
    return sorted((r["term"], r["id"] or "") for r in firsts.collect())[1:]


def _range_of(postings: pa.RecordBatch, cuts: list[tuple[str, str]]) -> np.ndarray:
    """The number of ``cuts`` up to each posting's term and id."""
    terms = postings.column("term").dictionary_encode()
    words, term = np.array(terms.dictionary.to_pylist(), dtype=object), terms.indices.to_numpy()
    cut_terms = np.array([t for t, _ in cuts], dtype=object)
    place = np.searchsorted(cut_terms, words)[term]
    for code in np.flatnonzero(np.isin(words, cut_terms)):  # very common terms are divided by id
        rows = np.flatnonzero(term == code)
        ids = np.array([i or "" for i in postings.column("id").take(pa.array(rows)).to_pylist()], dtype=object)
        place[rows] += np.searchsorted(np.array([i for t, i in cuts if t == words[code]], dtype=object), ids, "right")
    return place


def document_postings(search_docs: DataFrame, fields=TEXT_FIELDS, analyzer: str = "swedish",
                      cuts: list[tuple[str, str]] | None = None) -> DataFrame:
    """The postings of documents whose ids don't repeat, without a shuffle.

    With ``cuts``, the column ``range`` numbers the range between them that holds the posting.
    """
    A.check_analyzer(analyzer)
    rows = _field_rows(search_docs, fields).select("id", "field", A.lower_text(F.col("value")).alias("toks"))

    def grouped(batches):
        for batch in batches:
            batch = batch.filter(pc.not_equal(batch.column("toks"), ""))
            tokens = pc.split_pattern(batch.column("toks"), " ")
            for rows in _token_runs(batch.set_column(2, "toks", tokens)):
                postings = _grouped_tokens(rows, analyzer)
                yield postings if cuts is None else postings.append_column("range", pa.array(_range_of(postings, cuts), pa.int32()))
    schema = T.StructType(POSTINGS_SCHEMA.fields + ([] if cuts is None else [T.StructField("range", T.IntegerType())]))
    return rows.mapInArrow(grouped, schema)


def build_postings(search_docs: DataFrame, fields=TEXT_FIELDS, analyzer: str = "swedish") -> DataFrame:
    """Per term, field and document: tf, sorted positions and the field's non-stop length.

    Each document's postings are complete before the shuffle, which only joins those of rows that
    share an id; no single token moves.
    """
    merged = F.sort_array(F.flatten(F.collect_list("positions")))
    return (
        document_postings(search_docs, fields, analyzer).groupBy("term", "field", "id")
        .agg(F.sum("tf").cast("int").alias("tf"), F.first("dl").alias("dl"),
             F.when(F.count("*") == 1, F.first("positions")).otherwise(merged).alias("positions"))
        .select("term", "field", "id", "tf", "dl", "positions")
    )


def field_lengths(search_docs: DataFrame, fields=TEXT_FIELDS, analyzer: str = "swedish") -> DataFrame:
    """``id, field, dl``: non-stop tokens per document field, computed row by row."""
    stop = list(A.stop_words(analyzer))
    rows = _field_rows(search_docs, fields)
    dl = F.size(F.filter(A.lower_tokens(F.col("value")), lambda t: ~t.isin(stop)))
    return rows.select("id", "field", dl.cast("int").alias("dl"))


def field_stats(search_docs: DataFrame, fields=TEXT_FIELDS, analyzer: str = "swedish") -> DataFrame:
    """``field, n_docs, avg_dl`` over the documents with at least one term in the field.

    Aggregated from document rows with map-side partial sums, so only a few rows per task
    are shuffled instead of the postings.
    """
    lengths = field_lengths(search_docs, fields, analyzer).where(F.col("dl") > 0)
    return lengths.groupBy("field").agg(F.count("*").alias("n_docs"), F.avg("dl").alias("avg_dl"))


def field_stats_from_postings(postings: DataFrame) -> DataFrame:
    """``field, n_docs, avg_dl`` from postings: every posting carries its field's length.

    Only the narrow ``field, id, dl`` columns are read, and the distinct (field, document)
    pairs are partially aggregated before the shuffle, so the text is not analysed again.
    """
    per_doc = postings.groupBy("field", "id").agg(F.first("dl").alias("dl"))
    return per_doc.groupBy("field").agg(F.count("*").alias("n_docs"), F.avg("dl").alias("avg_dl"))


def corpus_stats(postings: DataFrame, fstats: DataFrame) -> DataFrame:
    """``field, term, df, n_docs, avg_dl``: the inputs of BM25, over the whole index.

    The per-field table has one row per text field, so broadcasting it is bounded.
    """
    df = postings.groupBy("field", "term").agg(F.count("*").alias("df"))
    return df.join(F.broadcast(fstats), "field").select("field", "term", "df", "n_docs", "avg_dl")


@dataclass
class SearchIndex:
    """The three index tables; every search operator reads only these."""

    docs: DataFrame
    postings: DataFrame
    stats: DataFrame
    field_stats: DataFrame
    analyzer: str = "swedish"

    @property
    def spark(self) -> SparkSession:
        return self.docs.sparkSession


def build_index(docs: DataFrame, analyzer: str = "swedish") -> SearchIndex:
    """An unmaterialised index over stored documents (plans only; nothing runs)."""
    sdocs = to_search_documents(docs)
    postings = build_postings(sdocs, analyzer=analyzer)
    fstats = field_stats(sdocs, analyzer=analyzer)
    return SearchIndex(sdocs, postings, corpus_stats(postings, fstats), fstats, analyzer)


def write_index(docs: DataFrame, path: str, analyzer: str = "swedish") -> None:
    """Analyse stored documents and write the index tables under the new folder ``path``."""
    n = _partitions(docs.sparkSession)
    A.check_analyzer(analyzer)
    by_id(to_search_documents(docs), n).write.parquet(f"{path}/docs")
    sdocs = docs.sparkSession.read.parquet(f"{path}/docs")
    repeated = sdocs.groupBy("id").agg(F.count("*").alias("n")).where(F.col("n") > 1)
    if repeated.isEmpty():
        # Spark finds ranges by reading all rows once more; with known cuts each text is analysed once.
        cuts = term_cuts(sdocs, n, analyzer)
        postings = document_postings(sdocs, analyzer=analyzer, cuts=cuts).repartitionById(n, F.col("range")).drop("range")
    else:
        postings = build_postings(sdocs, analyzer=analyzer).repartitionByRange(n, "term", "id")
    write_postings(postings, path, analyzer)


def write_postings(postings: DataFrame, path: str, analyzer: str) -> None:
    """Write the postings of an index whose documents are written, and the statistics they give.

    Postings come in ranges of ``(term, id)`` and are sorted here, so a term lookup reads few files
    and row groups, and a very common term is spread over several files. Statistics come from the
    written postings with partial aggregation. The table of term statistics is written last.
    """
    spark = postings.sparkSession
    n = _partitions(spark)
    postings.sortWithinPartitions("term", "field", "id").write.parquet(f"{path}/postings")
    written = spark.read.schema(POSTINGS_SCHEMA).parquet(f"{path}/postings")
    spark.createDataFrame([(analyzer,)], "analyzer string").write.parquet(f"{path}/analyzer")
    field_stats_from_postings(written).write.parquet(f"{path}/field_stats")
    fstats = spark.read.parquet(f"{path}/field_stats")
    (corpus_stats(written, fstats).repartitionByRange(max(n // 4, 1), "term")
     .sortWithinPartitions("term").write.parquet(f"{path}/stats"))


def read_index(spark: SparkSession, path: str) -> SearchIndex:
    return SearchIndex(
        spark.read.parquet(f"{path}/docs"),
        spark.read.schema(POSTINGS_SCHEMA).parquet(f"{path}/postings"),
        spark.read.parquet(f"{path}/stats"),
        spark.read.parquet(f"{path}/field_stats"),
        spark.read.parquet(f"{path}/analyzer").first()["analyzer"],
    )
