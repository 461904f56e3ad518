"""Locating and caching the stored tables' derived search index within a session."""

from __future__ import annotations

from pyspark.sql import SparkSession

from sokvik.operators.index import SearchIndex, read_index, write_index
from sokvik.session import scratch_path
from sokvik.sources.tables import read_documents, table_path

_INDEX_PATHS: dict[tuple, str] = {}


def _table_state(spark: SparkSession, path: str) -> tuple:
    """Sizes and modification times of a table's files: changes when the table does."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return ()
    it = fs.listFiles(p, True)
    state = []
    while it.hasNext():
        f = it.next()
        state.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(state))


def stored_index(spark: SparkSession, base_dir: str, analyzer: str = "swedish") -> SearchIndex:
    """The search index of ``base_dir``'s document table, built once per session and table state.

    The index tables are written under the session's shared checkpoint folder, so every
    search reads Parquet postings sorted by term instead of re-analysing the corpus. A change
    of the table's files (an append, say) leads to a new build.
    """
    key = (spark.sparkContext.applicationId, base_dir.rstrip("/"), analyzer,
           _table_state(spark, table_path(base_dir, "document_store")))
    path = _INDEX_PATHS.get(key)
    if path is None:
        path = scratch_path(spark, "index")
        write_index(read_documents(spark, base_dir), path, analyzer=analyzer)
        _INDEX_PATHS[key] = path
    return read_index(spark, path)
