"""Archive sources: zip files to member rows, member bytes to JSON records, URL downloads.

Zip archives are not splittable, so one archive is read by one task (``binaryFile`` holds a
whole file per row); the member rows are spread again by the caller's next shuffle. JSON
decoding is pure Spark: a leading byte-order mark is cut from the bytes, UTF-8 is validated
with ``try_validate_utf8``, and ``from_json`` reads the record with an explicit schema in which
the attachment block stays raw JSON text, because it may be one object or an array.
"""

from __future__ import annotations

import io
import zipfile
from urllib.parse import urlparse
from dataclasses import dataclass
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sokvik.functions.text import strip_extension_upper

RECORD_SCHEMA = T.StructType([
    T.StructField("dokumentstatus", T.StructType([
        T.StructField("dokument", T.StructType([
            T.StructField(name, T.StringType())
            for name in ("dok_id", "rm", "nummer", "typ", "titel", "relaterat_id", "html")
        ])),
        T.StructField("dokbilaga", T.StringType()),
    ])),
])

ATTACHMENT_SCHEMA = T.StructType([
    T.StructField("dok_id", T.StringType()),
    T.StructField("fil_url", T.StringType()),
])

MEMBER_ROW_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("error", T.StringType()),
])

BOM = bytes.fromhex("EFBBBF")


@dataclass
class ArchiveRead:
    members: DataFrame
    unreadable: DataFrame


def _plain(uri: str) -> str:
    """A URI without its scheme: ``host/path`` for remote stores, ``path`` for local files."""
    p = urlparse(uri)
    body = p.path if p.scheme in ("", "file") else p.netloc + p.path
    return body.strip("/")


def _relative(path: str, folder: str) -> str:
    """``path`` relative to ``folder``, whatever scheme either is written with."""
    plain, base = _plain(path), _plain(folder)
    return plain[len(base):].lstrip("/") if plain.startswith(base) else plain


# Bytes of unpacked members that are held before they are passed on.
UNPACKED_AT_ONCE = 16 << 20


def _unzip_batches(folder: str, carry: tuple[str, ...] = ()):
    """A ``mapInPandas`` function: one row per zip member, or one error row per bad archive.

    Members are passed on as they are unpacked, so a large archive is never held unpacked.
    """
    columns = ["path", "member", "content", "error", *carry]

    def unzip(batches):
        for pdf in batches:
            out, held = [], 0
            for i, (path, content) in enumerate(zip(pdf["path"], pdf["content"])):
                rel = _relative(path, folder)
                extra = tuple(pdf[c].iloc[i] for c in carry)
                try:
                    with zipfile.ZipFile(io.BytesIO(content)) as zf:
                        for info in zf.infolist():
                            if info.is_dir():
                                continue
                            member = zf.read(info)
                            out.append((rel, info.filename, member, None, *extra))
                            held += len(member)
                            if held >= UNPACKED_AT_ONCE:
                                yield pd.DataFrame(out, columns=columns)
                                out, held = [], 0
                except Exception as exc:
                    out.append((rel, None, None, f"{type(exc).__name__}: {exc}", *extra))
            yield pd.DataFrame(out, columns=columns)
    return unzip


def read_archives(spark: SparkSession, folder: str, glob: str = "*.zip") -> ArchiveRead:
    """One row per member of every zip archive under ``folder``, plus unreadable archives.

    ``path`` is the archive's path relative to ``folder``; ``id`` is the member name without
    its last extension, upper-cased.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", glob).load(folder).select("path", "content"))
    rows = files.mapInPandas(_unzip_batches(folder), MEMBER_ROW_SCHEMA)
    members = rows.where(F.col("error").isNull()).select(
        "path", "member", strip_extension_upper(F.col("member")).alias("id"), "content")
    unreadable = rows.where(F.col("error").isNotNull()).select("path", "error")
    return ArchiveRead(members, unreadable)


def decoded_text(content: F.Column) -> F.Column:
    """Member bytes as a string: one leading BOM removed, null unless valid UTF-8."""
    no_bom = F.when(F.substring(content, 1, 3) == F.lit(BOM), F.substring(content, 4, (1 << 31) - 1)).otherwise(content)
    return F.try_validate_utf8(no_bom.cast("string"))


def is_json_object(text: F.Column) -> F.Column:
    """Whether a text is one JSON object and nothing else.

    Spark's JSON functions stop reading after the first value. So the text is read as the only
    element of an array and as the value of an object: no remainder can end both.
    """
    strict = {"allowSingleQuotes": "false"}
    alone = F.from_json(F.concat(F.lit("["), text, F.lit("\n]")), "array<map<string,string>>", strict)
    inside = F.from_json(F.concat(F.lit('{"value":'), text, F.lit("\n}")), "map<string,string>", strict)
    return F.coalesce((F.size(alone) == 1) & F.get(alone, 0).isNotNull() & inside.isNotNull(), F.lit(False))


def parse_json_records(members: DataFrame) -> DataFrame:
    """Decode each member and expose the record's fields; ``ok`` marks a decoded JSON object.

    Other columns of ``members`` are carried through unchanged.
    """
    text = decoded_text(F.col("content"))
    parsed = members.withColumn("_text", text).withColumn("ok", is_json_object(F.col("_text")))
    rec = F.from_json(F.col("_text"), RECORD_SCHEMA)
    parsed = parsed.withColumn("_rec", F.when(F.col("ok"), rec))
    doc = F.col("_rec.dokumentstatus.dokument")
    bil = F.col("_rec.dokumentstatus.dokbilaga")
    keep = [c for c in members.columns if c != "content"]
    return parsed.select(
        *keep, "ok",
        *[doc[f].alias(f) for f in ("dok_id", "rm", "nummer", "typ", "titel", "relaterat_id", "html")],
        bil.isNotNull().alias("has_attachment_block"),
        F.coalesce(F.array_contains(F.json_object_keys(bil), "bilaga"), F.lit(False)).alias("has_bilaga_key"),
        F.get_json_object(bil, "$.bilaga").alias("bilaga"),
    )


FETCH_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("error", T.StringType()),
])


def _fetch_batches(timeout: float):
    import urllib.error
    import urllib.request

    def fetch(batches):
        for pdf in batches:
            out = []
            for url in pdf["url"]:
                now = datetime.now(timezone.utc)
                try:
                    with urllib.request.urlopen(url, timeout=timeout) as resp:
                        out.append((url, now, int(getattr(resp, "status", None) or 200), resp.read(), None))
                except urllib.error.HTTPError as exc:
                    out.append((url, now, int(exc.code), None, f"HTTPError: {exc.code}"))
                except Exception as exc:
                    out.append((url, now, None, None, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=["url", "fetched_at", "status", "content", "error"])
    return fetch


def fetch_urls(urls: DataFrame, partitions: int | None = None, timeout: float = 60.0) -> DataFrame:
    """Download every ``url`` of a table into ``url, fetched_at, status, content, error``.

    URLs are spread over ``partitions`` tasks (default: the shuffle partition count), so the
    downloads run in parallel on the executors; write the result once to a landing table.
    """
    spark = urls.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return urls.select("url").repartition(n, "url").mapInPandas(_fetch_batches(timeout), FETCH_SCHEMA)


def land_urls(urls: DataFrame, landing_path: str, partitions: int | None = None, timeout: float = 60.0) -> int:
    """Download every URL of ``urls`` and append the results to the landing table.

    Each download is one row ``url, fetched_at, status, content, error``; a refetch adds a
    new row, so the landing table keeps the history of fetches (readers take the latest
    successful one). Returns the number of rows appended.
    """
    fetched = fetch_urls(urls, partitions, timeout).persist()
    try:
        n = fetched.count()
        fetched.write.mode("append").parquet(landing_path)
    finally:
        fetched.unpersist()
    return n
