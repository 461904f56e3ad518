"""Ingest jobs over the landed tables, each a function of ``(spark, base_dir)``.

The archive jobs read ``archive_members`` (the rows of downloaded zip archives), the catalogue
jobs read ``catalog_pages``, ``landing_pages`` and ``page_texts``; all of them read
``document_store`` to skip what is already stored. They return the new rows; writing them is
the job of :func:`sokvik.sources.sink.append_documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sokvik.functions import text as X
from sokvik.operators import catalog as C
from sokvik.operators import ingest as I
from sokvik.operators.index_store import index_pending
from sokvik.session import ensure_checkpoint_dir, scratch_path
from sokvik.sources import fs as FS
from sokvik.sources import tables as TB
from sokvik.sources.archives import parse_json_records as _parse
from sokvik.sources.html import html_text_col
from sokvik.sources.pdf import read_page_texts
from sokvik.sources.sink import append_documents, flags_of, read_rows, read_store

PARSED_COLUMNS = ["path", "member", "ok", "dok_id", "rm", "nummer", "typ", "titel", "relaterat_id",
                  "html", "has_attachment_block", "bilaga"]
FLAT_COLUMNS = ["path", "member", "id", "year", "number", "related_id", "type", "title", "html"]


def _members(spark, base_dir) -> DataFrame:
    return TB.read_archive_members(spark, base_dir)


def _flat(spark, base_dir) -> DataFrame:
    parsed = _parse(_members(spark, base_dir).select("path", "member", "content"))
    return I.flatten_metadata(parsed.where(F.col("ok")))


# --- archive jobs --------------------------------------------------------------------------------

def parse_json_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every archive member decoded (one BOM removed) and parsed as a JSON record."""
    return _parse(_members(spark, base_dir).select("path", "member", "content")).select(*PARSED_COLUMNS)


def flatten_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """Id, year, number, parent id, type, title and HTML of every parsed record."""
    return _flat(spark, base_dir).select(*FLAT_COLUMNS)


def filter_doc_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed records of report types ``sou`` and ``ds`` only."""
    return I.filter_doc_types(_flat(spark, base_dir)).select(*FLAT_COLUMNS)


def select_attachment(spark: SparkSession, base_dir: str) -> DataFrame:
    """The PDF URL of every parsed record from its attachment block."""
    return I.select_attachment(_flat(spark, base_dir)).select("path", "member", "id", "pdf_url")


def quarantine_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive members that cannot become documents, with the first failing reason."""
    return I.quarantine_records(_members(spark, base_dir))


def override_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record titles of 2000-2004 replaced by their looked-up alternative."""
    rows = I.filter_doc_types(_flat(spark, base_dir)).where(F.col("year").isNotNull())
    out = I.override_titles(rows, TB.read_title_overrides(spark, base_dir))
    return out.select("path", "member", "id", "title", "overridden")


def validate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candidates (members passing the checks, mapped to document columns) that fail validation."""
    parsed = I.parsed_records(_members(spark, base_dir))
    accepted = I.override_titles(parsed.where(F.col("outcome") == "accepted"),
                                 TB.read_title_overrides(spark, base_dir))
    return I.validate_documents(accepted).select("path", "member", "id", "reason")


def skip_existing_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive members whose id is not stored yet (content is not read)."""
    members = _members(spark, base_dir).select("path", "member", "landed_at")
    out = I.skip_existing_ids(members, TB.read_documents(spark, base_dir))
    return out.select("path", "member", "id", "landed_at")


def first_member_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One version of each archive document id: the earliest landing."""
    out = I.first_member_versions(_members(spark, base_dir))
    return out.select("id", "path", "member", "landed_at", "content")


def html_to_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plain text of every record's HTML, without scripts, styles and comments."""
    parsed = _parse(_members(spark, base_dir).select("path", "member", "content"))
    rows = parsed.where(F.col("ok") & F.col("html").isNotNull())
    return rows.select("path", "member", html_text_col(F.col("html")).alias("text"))


def ingest_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """New documents from the archive members that are not stored yet."""
    res = I.ingest_archives(_members(spark, base_dir), TB.read_documents(spark, base_dir),
                            TB.read_title_overrides(spark, base_dir))
    return res.documents


def ingest_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many archive members were inserted, skipped, filtered or rejected, by reason."""
    return I.ingest_report(_members(spark, base_dir), TB.read_documents(spark, base_dir),
                           TB.read_title_overrides(spark, base_dir))


def ingest_archives_into(spark: SparkSession, base_dir: str, store_path: str, rejects_path: str) -> int:
    """Ingest ``base_dir``'s archive members into the document table at ``store_path``.

    New documents are appended (stored rows never change) and rejects are written to
    ``rejects_path``; a second run over the same members appends nothing. Returns the number
    of documents appended.
    """
    res = I.ingest_archives(_members(spark, base_dir), read_rows(spark, store_path),
                            TB.read_title_overrides(spark, base_dir))
    res.rejects.write.mode("overwrite").parquet(rejects_path)
    return append_documents(res.documents, store_path)


def ingest_catalog_into(spark: SparkSession, base_dir: str, store_path: str, rejects_path: str) -> int:
    """Ingest ``base_dir``'s catalogue, landing pages and page texts into ``store_path``."""
    docs, rejects = C.ingest_catalog(TB.read_catalog_pages(spark, base_dir), TB.read_landing_pages(spark, base_dir),
                                     TB.read_page_texts(spark, base_dir), read_rows(spark, store_path))
    rejects.write.mode("overwrite").parquet(rejects_path)
    return append_documents(docs, store_path)


def load_corpus_into(spark: SparkSession, base_dir: str, store_path: str, index_root: str) -> DataFrame:
    """Load both sources into the document table at ``store_path``, index it and store the flags.

    A missing table is created. Where both sources hold an id, the archive's document is stored.
    Rejects go to ``<store_path>-rejects`` with their id and reason, each once. A second run over
    the same input writes no document, flag or index; later input adds its new documents. Returns
    the table as read back.
    """
    if not FS.exists(spark, store_path):
        spark.createDataFrame([], TB.DOCUMENT_SCHEMA).write.parquet(store_path)
    archive = I.ingest_archives(_members(spark, base_dir), read_rows(spark, store_path), TB.read_title_overrides(spark, base_dir))
    append_documents(archive.documents, store_path)
    documents, rejects = C.ingest_catalog(TB.read_catalog_pages(spark, base_dir), TB.read_landing_pages(spark, base_dir),
                                          TB.read_page_texts(spark, base_dir), read_rows(spark, store_path))
    append_documents(documents, store_path)
    found = archive.rejects.select("id", "reason").unionAll(rejects.select("urn", "reason"))
    old = f"{store_path.rstrip('/')}-rejects"
    if FS.exists(spark, old):
        found = found.subtract(spark.read.parquet(old))
    if not found.isEmpty():
        found.distinct().write.mode("append").parquet(old)
    index_pending(spark, read_rows(spark, store_path), index_root, flags_of(store_path))
    return read_store(spark, store_path)


def load_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first load of an archive: both sources ingested into an empty document table and indexed."""
    return load_corpus_into(spark, base_dir, scratch_path(spark, "documents"), scratch_path(spark, "index"))


# --- catalogue jobs ------------------------------------------------------------------------------

def extract_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every anchor of every successful catalogue fetch."""
    return C.extract_links(C.successful_fetches(TB.read_catalog_pages(spark, base_dir)))


def filter_links(spark: SparkSession, base_dir: str, needle: str = C.RESOLVER_HOST) -> DataFrame:
    """Catalogue anchors pointing at the URN resolver."""
    return C.filter_links(extract_links(spark, base_dir), needle)


def parse_catalog_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue entries (year, number, title, link, URN) of the latest good fetches."""
    return C.parse_catalog_entries(TB.read_catalog_pages(spark, base_dir))


def url_query_param(spark: SparkSession, base_dir: str, name: str = "urn") -> DataFrame:
    """The decoded ``urn`` parameter of every landing-page URL."""
    urls = TB.read_landing_pages(spark, base_dir).select("url").distinct()
    return urls.select("url", X.url_query_param_col(F.col("url"), name).alias("urn"))


def skip_existing_urns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue entries whose URN is not stored yet."""
    entries = C.parse_catalog_entries(TB.read_catalog_pages(spark, base_dir))
    return C.skip_existing_urns(entries, TB.read_documents(spark, base_dir)).select("url", "pos", "urn", "href")


def resolve_file_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """The PDF link (first anchor) of every landing page."""
    return C.resolve_file_links(TB.read_landing_pages(spark, base_dir))


def assemble_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every PDF's page texts joined in page order."""
    return C.assemble_pages(TB.read_page_texts(spark, base_dir))


def extract_page_texts_into(spark: SparkSession, base_dir: str, texts_path: str, rejects_path: str) -> DataFrame:
    """Write the page texts of the downloaded PDFs to the new folder ``texts_path`` and return them.

    PDFs that can't be read are listed with their url and the reason under ``rejects_path``.
    """
    ensure_checkpoint_dir(spark)
    rows = read_page_texts(TB.read_table(spark, base_dir, "remote_files")).checkpoint()
    rows.where("error IS NOT NULL").select(F.col("pdf_url").alias("url"), F.col("error").alias("reason")).write.parquet(rejects_path)
    rows.where("error IS NULL").select("pdf_url", "page_no", "text").write.parquet(texts_path)
    return spark.read.schema(TB.PAGE_TEXT_SCHEMA).parquet(texts_path)


def extract_page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The text of every page of the downloaded PDFs, from which the scanned series is ingested."""
    return extract_page_texts_into(spark, base_dir, scratch_path(spark, "page-texts"), scratch_path(spark, "unreadable-pdfs"))


def flatten_newlines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page texts with every CR and LF turned into a space."""
    p = TB.read_page_texts(spark, base_dir)
    return p.select("pdf_url", "page_no", X.flatten_newlines_col(F.col("text")).alias("text"))


def dehyphenate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page texts flattened, with words split over lines rejoined."""
    p = TB.read_page_texts(spark, base_dir)
    return p.select("pdf_url", "page_no", X.clean_page_text(F.col("text")).alias("text"))


def ingest_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """New scanned-series documents from the catalogue, landing pages and page texts."""
    docs, _ = C.ingest_catalog(TB.read_catalog_pages(spark, base_dir), TB.read_landing_pages(spark, base_dir),
                               TB.read_page_texts(spark, base_dir), TB.read_documents(spark, base_dir))
    return docs


def union_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """New documents of both sources in one table."""
    return C.union_sources(ingest_archives(spark, base_dir), ingest_catalog(spark, base_dir))


# --- reference SQL (DuckDB, tables as views named after them) ------------------------------------

FLAT_PAGE_TEXT_SQL = """
SELECT pdf_url, page_no, translate(text, chr(13) || chr(10), '  ') AS text FROM page_texts
"""

CLEAN_PAGE_TEXT_SQL = """
SELECT pdf_url, page_no, regexp_replace(translate(text, chr(13) || chr(10), '  '), '(- och)|- ', '\\1', 'g') AS text
FROM page_texts
"""

ASSEMBLED_PAGES_SQL = """
SELECT pdf_url, count(DISTINCT page_no)::BIGINT AS n_pages,
       coalesce(string_agg(text, '' ORDER BY page_no, text), '') AS text
FROM (SELECT DISTINCT pdf_url, page_no, text FROM page_texts) GROUP BY pdf_url
"""

UNSTORED_MEMBERS_SQL = """
SELECT path, member, upper(regexp_replace(member, '\\.[^.]*$', '')) AS id, landed_at
FROM archive_members
WHERE upper(regexp_replace(member, '\\.[^.]*$', '')) NOT IN (SELECT id FROM document_store)
"""

FIRST_MEMBER_VERSIONS_SQL = """
SELECT id, path, member, landed_at, content FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at, path, member, content) AS rn
  FROM (SELECT upper(regexp_replace(member, '\\.[^.]*$', '')) AS id, * FROM archive_members))
WHERE rn = 1
"""

_RECORDS_CTE = """
decoded AS (
  SELECT path, member, landed_at,
         try(decode(CASE WHEN content[1:3] = '\\xEF\\xBB\\xBF'::BLOB THEN content[4:] ELSE content END)) AS t
  FROM archive_members),
records AS (
  SELECT path, member, landed_at, ok, CASE WHEN ok THEN t END AS j
  FROM (SELECT *, CASE WHEN coalesce(json_valid(t), false) THEN json_type(t) = 'OBJECT' ELSE false END AS ok
        FROM decoded)),
parsed AS (
  SELECT path, member, landed_at, ok,
         json_extract_string(j, '$.dokumentstatus.dokument.dok_id') AS dok_id,
         json_extract_string(j, '$.dokumentstatus.dokument.rm') AS rm,
         json_extract_string(j, '$.dokumentstatus.dokument.nummer') AS nummer,
         json_extract_string(j, '$.dokumentstatus.dokument.typ') AS typ,
         json_extract_string(j, '$.dokumentstatus.dokument.titel') AS titel,
         json_extract_string(j, '$.dokumentstatus.dokument.relaterat_id') AS relaterat_id,
         json_extract_string(j, '$.dokumentstatus.dokument.html') AS html,
         coalesce(json_type(j, '$.dokumentstatus.dokbilaga') NOT IN ('NULL'), false) AS has_attachment_block,
         coalesce(json_exists(json_extract(j, '$.dokumentstatus.dokbilaga'), '$.bilaga')
                  AND json_type(j, '$.dokumentstatus.dokbilaga') = 'OBJECT', false) AS has_bilaga_key,
         CASE WHEN json_type(j, '$.dokumentstatus.dokbilaga.bilaga') NOT IN ('NULL')
              THEN json_extract(j, '$.dokumentstatus.dokbilaga.bilaga') END AS bilaga
  FROM records),
flat AS (
  SELECT path, member, landed_at, ok, has_attachment_block, has_bilaga_key, bilaga,
         CASE WHEN ok THEN upper(dok_id) ELSE upper(regexp_replace(member, '\\.[^.]*$', '')) END AS id,
         CASE WHEN regexp_full_match(trim(rm), '[+-]?[0-9]+') THEN TRY_CAST(trim(rm) AS INTEGER) END AS year,
         nummer AS number, relaterat_id AS related_id, typ AS type, titel AS title, html
  FROM parsed),
attached AS (
  SELECT *, CASE json_type(bilaga)
              WHEN 'OBJECT' THEN json_extract_string(bilaga, '$.fil_url')
              WHEN 'ARRAY' THEN json_extract_string(list_filter(CAST(json_extract(bilaga, '$[*]') AS JSON[]),
                   lambda e: upper(json_extract_string(e, '$.dok_id')) = id)[1], '$.fil_url') END AS pdf_url
  FROM flat)"""

PARSED_RECORDS_SQL = f"""WITH {_RECORDS_CTE}
SELECT path, member, ok, dok_id, rm, nummer, typ, titel, relaterat_id, html, has_attachment_block,
       CAST(bilaga AS VARCHAR) AS bilaga FROM parsed"""

FLAT_RECORDS_SQL = f"""WITH {_RECORDS_CTE}
SELECT path, member, id, year, number, related_id, type, title, html FROM flat WHERE ok"""

REPORT_TYPES_SQL = f"""WITH {_RECORDS_CTE}
SELECT path, member, id, year, number, related_id, type, title, html FROM flat WHERE ok AND type IN ('sou', 'ds')"""

ATTACHMENTS_SQL = f"WITH {_RECORDS_CTE} SELECT path, member, id, pdf_url FROM attached WHERE ok"

QUARANTINE_SQL = f"""WITH {_RECORDS_CTE}
SELECT path, member, id, reason FROM (
  SELECT path, member, id,
         CASE WHEN NOT ok THEN 'bad_json'
              WHEN type IS NULL OR type NOT IN ('sou', 'ds') THEN NULL
              WHEN year IS NULL THEN 'bad_year'
              WHEN NOT has_attachment_block OR NOT has_bilaga_key THEN 'no_attachment'
              WHEN pdf_url IS NULL OR pdf_url = '' THEN 'no_pdf_url' END AS reason
  FROM attached) WHERE reason IS NOT NULL"""

OVERRIDDEN_TITLES_SQL = f"""WITH {_RECORDS_CTE}
SELECT f.path, f.member, f.id,
       CASE WHEN f.year BETWEEN 2000 AND 2004 AND o.title IS NOT NULL THEN o.title ELSE f.title END AS title,
       coalesce(f.year BETWEEN 2000 AND 2004 AND o.title IS NOT NULL, false) AS overridden
FROM flat f LEFT JOIN title_overrides o
  ON upper(f.type) || ' ' || CAST(f.year AS VARCHAR) || ':' || f.number = o.doc_key
WHERE f.ok AND f.type IN ('sou', 'ds') AND f.year IS NOT NULL"""

LANDING_URNS_SQL = """
SELECT url, CASE WHEN v <> '' THEN url_decode(replace(v, '+', ' ')) END AS urn FROM (
  SELECT url, substr(list_filter(string_split(regexp_extract(url, '^[^?#]*\\?([^#]*)', 1), '&'),
                                 lambda p: starts_with(p, 'urn='))[1], 5) AS v
  FROM (SELECT DISTINCT url FROM landing_pages))"""

VALIDATION_FAILURES_SQL = f"""WITH {_RECORDS_CTE},
accepted AS (
  SELECT *, CASE WHEN NOT ok THEN 'bad_json'
                 WHEN type IS NULL OR type NOT IN ('sou', 'ds') THEN 'filtered'
                 WHEN year IS NULL THEN 'bad_year'
                 WHEN NOT has_attachment_block OR NOT has_bilaga_key THEN 'no_attachment'
                 WHEN pdf_url IS NULL OR pdf_url = '' THEN 'no_pdf_url' END AS check_failed
  FROM attached),
candidates AS (
  SELECT a.path, a.member, a.id, a.landed_at, a.year, a.number, a.type,
         CASE WHEN a.year BETWEEN 2000 AND 2004 AND o.title IS NOT NULL THEN o.title ELSE a.title END AS title
  FROM accepted a LEFT JOIN title_overrides o
    ON upper(a.type) || ' ' || CAST(a.year AS VARCHAR) || ':' || a.number = o.doc_key
  WHERE a.check_failed IS NULL),
numbered AS (
  SELECT *, CASE WHEN id IS NULL THEN 1
                 ELSE row_number() OVER (PARTITION BY id ORDER BY landed_at, path, member) END AS n
  FROM candidates)
SELECT path, member, id, reason FROM (
  SELECT path, member, id,
         CASE WHEN id IS NULL THEN 'null_id' WHEN year IS NULL THEN 'null_year'
              WHEN number IS NULL THEN 'null_number' WHEN type IS NULL THEN 'null_type'
              WHEN title IS NULL THEN 'null_title' WHEN n > 1 THEN 'duplicate_id' END AS reason
  FROM numbered) WHERE reason IS NOT NULL"""

INGEST_REPORT_SQL = """WITH members AS (
  SELECT *, upper(regexp_replace(member, '\\.[^.]*$', '')) AS mid FROM archive_members),
live AS (
  SELECT *, row_number() OVER (PARTITION BY mid ORDER BY landed_at, path, member, content) AS rn
  FROM members WHERE mid NOT IN (SELECT id FROM document_store)),
chosen AS (SELECT path, member, landed_at, content FROM live WHERE rn = 1),
""" + _RECORDS_CTE.replace("FROM archive_members", "FROM chosen") + """,
checked AS (
  SELECT *, CASE WHEN NOT ok THEN 'rejected'
                 WHEN type IS NULL OR type NOT IN ('sou', 'ds') THEN 'filtered_type'
                 WHEN year IS NULL OR NOT has_attachment_block OR NOT has_bilaga_key
                      OR pdf_url IS NULL OR pdf_url = '' THEN 'rejected' END AS outcome,
            CASE WHEN NOT ok THEN 'bad_json'
                 WHEN type IS NULL OR type NOT IN ('sou', 'ds') THEN NULL
                 WHEN year IS NULL THEN 'bad_year'
                 WHEN NOT has_attachment_block OR NOT has_bilaga_key THEN 'no_attachment'
                 WHEN pdf_url IS NULL OR pdf_url = '' THEN 'no_pdf_url' END AS reason
  FROM attached),
candidates AS (
  SELECT c.*, CASE WHEN c.year BETWEEN 2000 AND 2004 AND o.title IS NOT NULL THEN o.title ELSE c.title END AS final_title
  FROM checked c LEFT JOIN title_overrides o
    ON upper(c.type) || ' ' || CAST(c.year AS VARCHAR) || ':' || c.number = o.doc_key
  WHERE c.outcome IS NULL),
validated AS (
  SELECT CASE WHEN id IS NULL THEN 'null_id' WHEN year IS NULL THEN 'null_year'
              WHEN number IS NULL THEN 'null_number' WHEN type IS NULL THEN 'null_type'
              WHEN final_title IS NULL THEN 'null_title'
              WHEN row_number() OVER (PARTITION BY id ORDER BY landed_at, path, member) > 1
                   AND id IS NOT NULL THEN 'duplicate_id' END AS reason
  FROM candidates),
outcomes AS (
  SELECT 'skipped_stored' AS status, NULL AS reason FROM members WHERE mid IN (SELECT id FROM document_store)
  UNION ALL SELECT 'skipped_repeat', NULL FROM live WHERE rn > 1
  UNION ALL SELECT outcome, reason FROM checked WHERE outcome IS NOT NULL
  UNION ALL SELECT CASE WHEN reason IS NULL THEN 'inserted' ELSE 'rejected' END, reason FROM validated)
SELECT status, reason, count(*) AS count FROM outcomes GROUP BY status, reason"""
