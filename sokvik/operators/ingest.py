"""Archive ingest: landed zip members to new stored documents, with rejects set aside.

The job is a chain of DataFrame steps. Stored ids are removed with an anti join *before* any
JSON or HTML work; one version per id is chosen with a grouped ``min`` over a struct (partial
aggregation keeps a hot id from landing in one task); the only Python step, HTML to text, runs
last and only on accepted rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sokvik.functions import text as X
from sokvik.session import ensure_checkpoint_dir
from sokvik.sources.archives import ATTACHMENT_SCHEMA, parse_json_records
from sokvik.sources.html import html_text_col
from sokvik.sources.tables import DOCUMENT_COLUMNS

DOC_TYPES = ("sou", "ds")
OVERRIDE_YEARS = (2000, 2004)
ARCHIVE_SOURCE = "riksdagen"

# Required document columns checked before a row is stored, in the order reasons are given.
REQUIRED_COLUMNS = ("id", "year", "number", "type", "title")

# Lookup tables up to this many rows are broadcast; larger ones are joined by the planner.
SMALL_TABLE_ROWS = 1_000_000

MEMBER_ORDER = ("landed_at", "path", "member")


def broadcast_if_small(df: DataFrame, max_rows: int = SMALL_TABLE_ROWS) -> DataFrame:
    """Broadcast ``df`` only after counting it; beyond ``max_rows`` leave it to the planner."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def with_member_id(members: DataFrame) -> DataFrame:
    """Add ``id``: the member name without its last extension, upper-cased."""
    return members.withColumn("id", X.strip_extension_upper(F.col("member")))


def skip_existing_ids(members: DataFrame, docs: DataFrame, max_broadcast_ids: int = SMALL_TABLE_ROWS) -> DataFrame:
    """Members whose id is not stored; content is never parsed for the dropped ones.

    The stored ids are broadcast when their count is within ``max_broadcast_ids``, so the
    member bytes are not shuffled for the anti join; beyond that the planner joins them.
    """
    if "id" not in members.columns:
        members = with_member_id(members)
    return members.join(broadcast_if_small(docs.select("id"), max_broadcast_ids), "id", "left_anti")


def first_member_versions(members: DataFrame, order=MEMBER_ORDER) -> DataFrame:
    """One member per id: the earliest by ``landed_at``, then ``path``, then ``member``.

    A grouped ``min`` over a struct is partially aggregated on the map side, so an id repeated
    in many downloads never gathers all its rows in one task.
    """
    if "id" not in members.columns:
        members = with_member_id(members)
    rest = [c for c in members.columns if c not in ("id", *order)]
    first = F.min(F.struct(*order, *rest)).alias("m")
    return members.groupBy("id").agg(first).select("id", *[F.col(f"m.{c}").alias(c) for c in (*order, *rest)])


def year_int_col(rm: Column) -> Column:
    """``rm`` as an int when it is an optional sign and decimal digits (spaces trimmed)."""
    t = F.trim(rm)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def flatten_metadata(parsed: DataFrame) -> DataFrame:
    """Id (upper-cased), year, number, parent id, type, title and HTML of each parsed record."""
    keep = [c for c in parsed.columns if c not in ("id",)]
    return parsed.select(
        *[c for c in keep],
        F.upper("dok_id").alias("id"),
        year_int_col(F.col("rm")).alias("year"),
        F.col("nummer").alias("number"),
        F.col("relaterat_id").alias("related_id"),
        F.col("typ").alias("type"),
        F.col("titel").alias("title"),
    )


def filter_doc_types(df: DataFrame, types=DOC_TYPES) -> DataFrame:
    """Keep types exactly in ``types`` (case-sensitive); null types are dropped."""
    return df.where(F.col("type").isin(list(types)))


def attachment_url_col(bilaga: Column, doc_id: Column) -> Column:
    """PDF URL from the attachment block: the first array entry for ``doc_id``, or the object's."""
    head = F.substring(F.ltrim(bilaga), 1, 1)
    arr = F.from_json(bilaga, T.ArrayType(ATTACHMENT_SCHEMA))
    obj = F.from_json(bilaga, ATTACHMENT_SCHEMA)
    from_arr = F.get(F.filter(arr, lambda e: F.upper(e["dok_id"]) == doc_id), 0)["fil_url"]
    return F.when(head == "[", from_arr).when(head == "{", obj["fil_url"])


def select_attachment(flat: DataFrame) -> DataFrame:
    return flat.withColumn("pdf_url", attachment_url_col(F.col("bilaga"), F.col("id")))


def quarantine_reason_col(types=DOC_TYPES) -> Column:
    """First failing check of a parsed, flattened record; null if accepted or type-filtered."""
    return (
        F.when(~F.col("ok"), F.lit("bad_json"))
        .when(~F.coalesce(F.col("type").isin(list(types)), F.lit(False)), F.lit(None))
        .when(F.col("year").isNull(), F.lit("bad_year"))
        .when(~F.col("has_attachment_block") | ~F.col("has_bilaga_key"), F.lit("no_attachment"))
        .when(F.col("pdf_url").isNull() | (F.col("pdf_url") == ""), F.lit("no_pdf_url"))
    )


def outcome_col(types=DOC_TYPES) -> Column:
    """``rejected``, ``filtered_type`` or ``accepted`` before validation."""
    return (F.when(~F.col("ok"), F.lit("rejected"))
            .when(~F.coalesce(F.col("type").isin(list(types)), F.lit(False)), F.lit("filtered_type"))
            .when(quarantine_reason_col(types).isNotNull(), F.lit("rejected"))
            .otherwise(F.lit("accepted")))


def parsed_records(members: DataFrame, types=DOC_TYPES) -> DataFrame:
    """Members parsed, flattened and checked: adds ``pdf_url``, ``reason`` and ``outcome``."""
    if "id" in members.columns:
        members = members.withColumnRenamed("id", "member_id")
    else:
        members = members.withColumn("member_id", X.strip_extension_upper(F.col("member")))
    flat = select_attachment(flatten_metadata(parse_json_records(members)))
    flat = flat.withColumn("id", F.when(F.col("ok"), F.col("id")).otherwise(F.col("member_id")))
    return flat.withColumn("reason", quarantine_reason_col(types)).withColumn("outcome", outcome_col(types))


def quarantine_records(members: DataFrame, types=DOC_TYPES) -> DataFrame:
    """``path, member, id, reason`` for every member that cannot become a document."""
    return parsed_records(members, types).where(F.col("reason").isNotNull()).select("path", "member", "id", "reason")


def override_titles(df: DataFrame, titles: DataFrame, years=OVERRIDE_YEARS) -> DataFrame:
    """Replace ``title`` by the override for ``"TYPE year:number"`` when the year is in range.

    Adds ``overridden``. The override list is broadcast only after its size is checked.
    """
    key = F.concat(F.upper("type"), F.lit(" "), F.col("year").cast("string"), F.lit(":"), F.col("number"))
    lookup = broadcast_if_small(titles.select(F.col("doc_key").alias("_key"), F.col("title").alias("_new_title")))
    j = df.withColumn("_key", key).join(lookup, "_key", "left")
    hit = F.col("year").between(years[0], years[1]) & F.col("_new_title").isNotNull()
    hit = F.coalesce(hit, F.lit(False))
    return j.withColumn("title", F.when(hit, F.col("_new_title")).otherwise(F.col("title"))) \
        .withColumn("overridden", hit).drop("_key", "_new_title")


def to_documents(accepted: DataFrame, source: str = ARCHIVE_SOURCE, carry=()) -> DataFrame:
    """Map accepted records to document columns; HTML becomes cleaned one-line text.

    The columns named in ``carry`` are kept beside them.
    """
    text = X.clean_page_text(html_text_col(F.col("html")))
    return accepted.select(
        "id", F.lit(None).cast("string").alias("urn"), "year", "number", "type", "title",
        F.lit(source).alias("source"), F.col("pdf_url").alias("url"), text.alias("full_text"),
        "related_id", F.lit(False).alias("is_indexed"), *carry,
    )


def missing_column_col() -> Column:
    """``null_<column>`` for the first required column that is null, else null."""
    return F.coalesce(*[F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in REQUIRED_COLUMNS])


def validate_documents(candidates: DataFrame, order=MEMBER_ORDER) -> DataFrame:
    """The candidates that may not be stored: ``order`` columns, ``id`` and the first ``reason``.

    Of candidates with one id, the first in ``order`` passes. Only the required columns are read;
    texts don't take part. Equal rows are counted before the shuffle, so neither an id nor a row
    that is repeated very often gathers in one task.
    """
    ensure_checkpoint_dir(candidates.sparkSession)
    keys = [*order, *REQUIRED_COLUMNS]
    rows = candidates.groupBy(*keys).agg(F.count("*").cast("int").alias("_copies")).checkpoint()
    firsts = rows.where(F.col("id").isNotNull()).groupBy("id").agg(F.min(F.struct(*keys)).alias("_first"))
    missing = missing_column_col()
    passing = F.when(missing.isNull() & F.struct(*keys).eqNullSafe(F.col("_first")), 1).otherwise(0)
    reasons = F.array_repeat(F.coalesce(missing, F.lit("duplicate_id")), F.col("_copies") - passing)
    return rows.join(firsts, "id", "left").select(*order, "id", F.explode(reasons).alias("reason"))


@dataclass
class IngestResult:
    documents: DataFrame
    rejects: DataFrame


def ingest_archives(members: DataFrame, docs: DataFrame, titles: DataFrame | None = None,
                    types=DOC_TYPES) -> IngestResult:
    """New documents from archive members, and ``(path, member, id, reason)`` rejects."""
    fresh = first_member_versions(skip_existing_ids(members, docs))
    parsed = parsed_records(fresh, types)
    rejects = parsed.where(F.col("outcome") == "rejected").select("path", "member", "id", "reason")
    accepted = parsed.where(F.col("outcome") == "accepted")
    if titles is not None:
        accepted = override_titles(accepted, titles)
    failing = validate_documents(accepted)
    documents = to_documents(accepted.join(failing, list(MEMBER_ORDER), "left_anti"))
    return IngestResult(documents, rejects.unionByName(failing.select("path", "member", "id", "reason")))


def ingest_report(members: DataFrame, docs: DataFrame, titles: DataFrame | None = None,
                  types=DOC_TYPES) -> DataFrame:
    """``status, reason, count``: the outcome of every member row of an archive ingest run.

    Rows that the run never opens are counted by id alone, without their content; the others go
    through the same steps as in ``ingest_archives``.
    """
    stored = docs.select("id").distinct().withColumn("_stored", F.lit(True))
    of_id = with_member_id(members).groupBy("id").agg(F.count("*").alias("_n")).join(stored, "id", "left")
    skipped = of_id.select(
        F.when(F.col("_stored"), F.lit("skipped_stored")).otherwise(F.lit("skipped_repeat")).alias("status"),
        F.lit(None).cast("string").alias("reason"),
        (F.col("_n") - F.when(F.col("_stored"), 0).otherwise(1)).alias("n")).where("n > 0")

    parsed = parsed_records(first_member_versions(skip_existing_ids(members, docs)), types)
    accepted = parsed.where(F.col("outcome") == "accepted")
    if titles is not None:
        accepted = override_titles(accepted, titles)
    failing = validate_documents(accepted).groupBy("reason").agg(F.count("*").alias("n"))
    opened = parsed.groupBy("outcome", "reason").agg(F.count("*").alias("n"))
    passed = F.when(F.col("outcome") == "accepted", F.lit("inserted")).otherwise(F.col("outcome"))
    outcomes = [
        skipped,
        opened.select(passed.alias("status"), "reason", "n"),
        failing.select(F.lit("rejected").alias("status"), "reason", "n"),
        failing.select(F.lit("inserted").alias("status"), F.lit(None).cast("string").alias("reason"), -F.col("n")),
    ]
    counts = reduce(DataFrame.unionAll, outcomes).groupBy("status", "reason").agg(F.sum("n").alias("count"))
    return counts.where(F.col("count") > 0)


def document_columns(df: DataFrame) -> DataFrame:
    return df.select(*DOCUMENT_COLUMNS)
