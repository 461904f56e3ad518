"""Scheduled refresh: ingest the current year's archives as they land, then index them.

Landed zip files are read as a Structured Streaming file source (``binaryFile``), oldest
first, so an earlier landing of an id is ingested before a later one. Each micro-batch runs
the archive ingest against the current store, appends the new documents (an anti join on
``id`` makes a replayed batch add nothing), writes its rejects under the batch id, and indexes and
flags every stored document that has no flag yet. An archive that can't be read is a reject
with its error; a good copy landed later, in another folder, is ingested like any new file. The stream's checkpoint records which
files were consumed, so a restart resumes where the last committed batch ended.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sokvik.operators import index_store as S
from sokvik.operators.ingest import ingest_archives
from sokvik.sources.archives import MEMBER_ROW_SCHEMA, _unzip_batches
from sokvik.sources.sink import append_documents, flags_of, read_rows

ARCHIVE_TYPES = ("sou", "ds")

BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def archive_glob(year: int, types=ARCHIVE_TYPES) -> str:
    """File-name pattern of one year's archives, e.g. ``{sou,ds}-2026.json.zip``."""
    return "{" + ",".join(types) + "}" + f"-{year}.json.zip"


def landed_members(files: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Members of a batch of landed files, and a reject for each archive that can't be read.

    ``landed_at`` is the file's modification time.
    """
    rows = files.select("path", "content", F.col("modificationTime").alias("landed_at"))
    schema = T.StructType(MEMBER_ROW_SCHEMA.fields + [T.StructField("landed_at", T.TimestampType())])
    unzip = _unzip_batches(folder, carry=("landed_at",))
    out = rows.mapInPandas(unzip, schema)
    unreadable = out.where(F.col("error").isNotNull()).select(
        "path", "member", F.lit(None).cast("string").alias("id"),
        F.concat(F.lit("unreadable_archive: "), F.col("error")).alias("reason"))
    return out.where(F.col("error").isNull()).drop("error"), unreadable


def refresh_batch(batch: DataFrame, batch_id: int, *, folder: str, store_path: str, index_root: str,
                  rejects_path: str, titles: DataFrame | None) -> None:
    """One micro-batch: ingest, append, quarantine, then index what is new."""
    spark = batch.sparkSession
    members, unreadable = landed_members(batch, folder)
    store = read_rows(spark, store_path)
    res = ingest_archives(members, store, titles)
    res.rejects.unionByName(unreadable).write.mode("overwrite").parquet(f"{rejects_path}/batch_id={batch_id}")
    append_documents(res.documents, store_path)
    S.index_pending(spark, read_rows(spark, store_path), index_root, flags_of(store_path))


def refresh_incremental(spark: SparkSession, landing_folder: str, store_path: str, index_root: str,
                        checkpoint: str, rejects_path: str, titles: DataFrame | None = None,
                        year: int | None = None, files_per_batch: int = 50, available_now: bool = True):
    """Start the refresh stream; with ``available_now`` it processes what has landed and stops."""
    year = year or _dt.datetime.now(_dt.timezone.utc).year
    source = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("recursiveFileLookup", "true")
              .option("pathGlobFilter", archive_glob(year))
              .option("maxFilesPerTrigger", files_per_batch)
              .option("maxFileAge", "3650d")
              .load(landing_folder))

    def run(batch, batch_id):
        refresh_batch(batch, batch_id, folder=landing_folder, store_path=store_path, index_root=index_root,
                      rejects_path=rejects_path, titles=titles)

    writer = source.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 hour")
    return writer.start()
