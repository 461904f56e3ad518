"""Explicit schemas and readers for the stored and landed tables.

Every job reads its inputs with a declared schema, so a drifting file fails loudly instead of
changing column types, and Parquet column pruning and filter pushdown stay available.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DOCUMENT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("urn", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("number", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("full_text", T.StringType()),
    T.StructField("related_id", T.StringType()),
    T.StructField("is_indexed", T.BooleanType()),
])

DOCUMENT_COLUMNS = [f.name for f in DOCUMENT_SCHEMA.fields]

ARCHIVE_MEMBER_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("landed_at", T.TimestampType()),
])

TITLE_OVERRIDE_SCHEMA = T.StructType([
    T.StructField("doc_key", T.StringType()),
    T.StructField("title", T.StringType()),
])

FETCHED_PAGE_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

PAGE_TEXT_SCHEMA = T.StructType([
    T.StructField("pdf_url", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("text", T.StringType()),
])

SEARCH_REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("q", T.StringType()),
    T.StructField("year", T.ArrayType(T.StringType())),
    T.StructField("type", T.ArrayType(T.StringType())),
    T.StructField("sort_by", T.StringType()),
    T.StructField("order_by", T.StringType()),
    T.StructField("page", T.IntegerType()),
])

REMOTE_FILE_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("content", T.BinaryType()),
])

SCHEMAS = {
    "document_store": DOCUMENT_SCHEMA,
    "archive_members": ARCHIVE_MEMBER_SCHEMA,
    "title_overrides": TITLE_OVERRIDE_SCHEMA,
    "catalog_pages": FETCHED_PAGE_SCHEMA,
    "landing_pages": FETCHED_PAGE_SCHEMA,
    "page_texts": PAGE_TEXT_SCHEMA,
    "search_requests": SEARCH_REQUEST_SCHEMA,
    "remote_files": REMOTE_FILE_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one named table under ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "document_store")


def read_archive_members(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "archive_members")


def read_title_overrides(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "title_overrides")


def read_catalog_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "catalog_pages")


def read_landing_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "landing_pages")


def read_page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "page_texts")


def read_search_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "search_requests")
