"""Steps shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sokvik.session import ensure_checkpoint_dir, scratch_path

WHITE = r"\x20\x09-\x0D"
WORD = f"[^{WHITE}]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

ROWS_PER_RANGE = 50_000


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def text_of(df: DataFrame) -> Column:
    """The text column with null read as an empty text."""
    return F.coalesce(df["text"], F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays."""
    return F.translate(text, UPPER, LOWER)


def id_remainder(doc_id: Column, modulus: int) -> Column:
    """The remainder of the CRC-32 of an id's decimal text, used to hold rows out."""
    return F.crc32(doc_id.cast("string").cast("binary")) % modulus


def settled(df: DataFrame) -> DataFrame:
    """Compute a narrow frame once, in the shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write a wide or long frame as a Parquet table in the shared folder; returns it and its path."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def remove_table(spark: SparkSession, path: str) -> None:
    """Delete a table that this run wrote with ``stored`` and no longer reads."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(where, True)


def commonest(counts: DataFrame, most: int) -> DataFrame:
    """The rows with the largest counts ``n``, at most ``most`` of them.

    The least count that still fits is found from a histogram over powers of ``2 ** (1 / 8)``, so
    no row is sorted or sent to the driver for it. Rows of the last, partly fitting step stay out.
    """
    step = F.floor(F.log2("n") * 8)
    steps = {r["step"]: r["rows"] for r in counts.groupBy(step.alias("step")).agg(F.count("*").alias("rows")).collect()}
    least, total = 8 * 64, 0
    for at in sorted(steps, reverse=True):
        total += steps[at]
        if total > most:
            break
        least = at
    return counts.where(step >= least)


def running_sum(df: DataFrame, group: str, key: str, value: str, rows: int, name: str = "before") -> DataFrame:
    """Add the sum of ``value`` over the rows of the same group that come earlier by ``key``.

    ``key`` must be a uniform 64-bit hash. Its range is cut evenly into as many parts as ``rows``
    needs, each part is summed in order by itself, and the totals of the earlier parts are
    added, so that a group holding most rows is spread over many tasks.
    """
    bits = max(0, (rows // ROWS_PER_RANGE).bit_length())
    part = F.shiftright(F.col(key), 63 - bits) if bits else F.lit(0).cast("long")
    parted = df.withColumn("_part", part).withColumn("_group", F.coalesce(F.hash(group), F.lit(0)))
    own = Window.partitionBy("_group", group, "_part").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("_group", group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = parted.groupBy("_group", group, "_part").agg(F.sum(value).alias("_sum"))
    offsets = totals.select(F.col(group).alias("_of"), F.col("_part").alias("_at"),
                            F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    summed = parted.withColumn(name, F.coalesce(F.sum(value).over(own), F.lit(0)))
    same = summed[group].eqNullSafe(offsets["_of"]) & (summed["_part"] == offsets["_at"])
    return summed.join(offsets, same).withColumn(name, F.col(name) + F.col("_offset")).select(*df.columns, name)


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is its smallest node.

    Alternates two steps until nothing changes: every node's larger neighbours are linked to its
    smallest one, then its smaller neighbours are. Both are grouped minima and plain joins, so a
    node with very many neighbours needs no list of them, and the number of rounds grows with
    the logarithm of the component's size. Links to null or to oneself have no effect.
    """
    now = settled(links.where(F.col("a") != F.col("b"))
                  .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = _mark(now)
    while seen[0]:
        both = now.unionAll(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        up = both.join(low, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        up = up.distinct()
        least = up.groupBy("a").agg(F.min("b").alias("low"))
        down = up.join(least, "a").where(F.col("b") != F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        now = settled(down.unionAll(least.select("a", F.col("low").alias("b"))).distinct())
        before, seen = seen, _mark(now)
        if seen == before:
            break
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        now.select("b", "b").distinct())


def _mark(links: DataFrame) -> tuple:
    """A number of rows and a checksum that tell two sets of links apart."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
