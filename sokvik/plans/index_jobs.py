"""Index upkeep jobs over the stored document table, each a function of ``(spark, base_dir)``.

Indexes and flags are written under the session's shared checkpoint folder; the stored table
under ``base_dir`` is only read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sokvik.operators import index_store as S
from sokvik.session import scratch_path
from sokvik.sources.tables import read_documents


def scan_pending(spark: SparkSession, base_dir: str, reindex: bool = False) -> DataFrame:
    """Stored documents still to be indexed (all of them when reindexing)."""
    return S.scan_pending(read_documents(spark, base_dir), reindex)


def count_pending(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many stored documents are not indexed, and whether a load should run."""
    return S.count_pending(read_documents(spark, base_dir))


def load_pending(spark: SparkSession, base_dir: str, index_root: str, flags_path: str) -> tuple[DataFrame, DataFrame]:
    """Index every unindexed stored document into the index at ``index_root``.

    Returns the document table after the job, flagged from the table at ``flags_path``, and a
    report of indexed and failed counts. Nothing is written when nothing is pending.
    """
    return S.index_pending(spark, read_documents(spark, base_dir), index_root, flags_path)


def index_pending(spark: SparkSession, base_dir: str) -> DataFrame:
    """Index every unindexed stored document; returns the document table after the job."""
    after, _ = load_pending(spark, base_dir, scratch_path(spark, "index"), scratch_path(spark, "indexed"))
    return after


def rebuild_index(spark: SparkSession, base_dir: str, flags_path: str | None = None) -> DataFrame:
    """Rebuild the index from every stored document and flag them all; returns its per-field statistics."""
    flags_path = flags_path or scratch_path(spark, "indexed")
    return S.index_field_summary(S.rebuild_index(spark, read_documents(spark, base_dir), scratch_path(spark, "index"), flags_path))


# --- reference SQL (DuckDB, tables as views named after them) ------------------------------------

PENDING_COUNT_SQL = """
SELECT count(*) FILTER (WHERE NOT is_indexed)::BIGINT AS pending, count(*)::BIGINT AS total,
       count(*) FILTER (WHERE NOT is_indexed) > 0 AS run_load
FROM document_store
"""

PENDING_DOCUMENTS_SQL = "SELECT * FROM document_store WHERE NOT is_indexed"

def _field_summary_sql() -> str:
    from sokvik.plans.search_jobs import _TOKENS_CTE

    return f"""WITH {_TOKENS_CTE}
SELECT s.field, s.n_docs, s.avg_dl, p.n_terms, p.n_postings FROM field_stats s JOIN (
  SELECT field, count(DISTINCT term) AS n_terms, count(*) AS n_postings FROM postings GROUP BY field) p
ON s.field = p.field"""


INDEX_FIELD_SUMMARY_SQL = _field_summary_sql()

# Every pending document ends up in the index and every other row was flagged already.
INDEXED_STORE_SQL = """
SELECT id, urn, year, number, type, title, source, url, full_text, related_id, true AS is_indexed
FROM document_store
"""
