"""What the archive holds and lacks: citations between reports, gaps in their numbering, changed downloads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sokvik.functions.text import leading_number_col
from sokvik.operators.ingest import MEMBER_ORDER, missing_column_col, override_titles, parsed_records, to_documents

# A report cited in running text, such as `SOU 2007:100` or `Ds 1998:4`: label, year and number.
CITATION_PATTERN = (r"(?<![\p{L}\p{Nd}])((?i:sou|ds))\p{IsWhite_Space}+([0-9]{4}):([0-9]{1,4})(?![\p{L}\p{Nd}])")

# Document columns in which two downloads of a report are compared, in alphabetical order.
COMPARED_COLUMNS = ("full_text", "number", "related_id", "title", "type", "url", "year")


def report_citations(docs: DataFrame) -> DataFrame:
    """``id, cited_type, cited_year, cited_number, mentions, stored_parts``: who cites which report.

    A report may be stored in several parts (``12``, ``12 del 2``); ``stored_parts`` counts them, 0 if
    it isn't stored. Citations of the document's own report are left out. Mentions are counted in
    the task that reads the text, so only one row per document and cited report is shuffled.
    """
    cited = F.explode(F.regexp_extract_all("full_text", F.lit(CITATION_PATTERN), 0)).alias("_cited")
    number = leading_number_col(F.col("number"))
    found = docs.select("id", "type", "year", number.alias("number"), cited)
    part = [F.regexp_extract("_cited", CITATION_PATTERN, i) for i in (1, 2, 3)]
    found = found.select("id", "type", "year", "number", F.lower(part[0]).alias("cited_type"),
                         part[1].cast("int").alias("cited_year"), part[2].cast("int").alias("cited_number"))
    own = F.struct("type", "year", "number") == F.struct("cited_type", "cited_year", "cited_number")
    mentions = (found.where(~F.coalesce(own, F.lit(False)))
                .groupBy("id", "cited_type", "cited_year", "cited_number").agg(F.count("*").alias("mentions")))
    parts = docs.groupBy(F.col("type").alias("cited_type"), F.col("year").alias("cited_year"),
                         number.alias("cited_number")).agg(F.count("*").alias("stored_parts"))
    return (mentions.join(parts, ["cited_type", "cited_year", "cited_number"], "left")
            .select("id", "cited_type", "cited_year", "cited_number", "mentions",
                    F.coalesce("stored_parts", F.lit(0)).cast("bigint").alias("stored_parts")))


def missing_reports(docs: DataFrame, catalogued: DataFrame, landed: DataFrame) -> DataFrame:
    """``type, year, first_number, last_number, catalogued, landed``: runs of report numbers not stored.

    Each input has ``type, year, number``. Numbers run from 1 to the highest that any input knows
    for the type and year; ``catalogued`` and ``landed`` count the run's numbers that the catalogue and
    the archives offer. Runs are the space between neighbouring stored numbers, so a very high
    number adds one row, not as many as the numbers below it.
    """
    sources = ("stored", "catalogued", "landed")
    known = reduce(DataFrame.unionAll, [
        df.select("type", "year", leading_number_col(F.col("number")).cast("bigint").alias("n"),
                  *[F.lit(int(s == source)).alias(s) for s in sources])
        for source, df in zip(sources, (docs, catalogued, landed))])
    known = known.where("type IS NOT NULL AND year IS NOT NULL AND n IS NOT NULL")
    numbers = known.groupBy("type", "year", "n").agg(*[F.max(s).alias(s) for s in sources])
    upwards = Window.partitionBy("type", "year").orderBy("n")
    below = F.coalesce(F.max(F.when(F.col("stored") == 1, F.col("n"))).over(upwards), F.lit(0))
    runs = (numbers.withColumn("below", below)
            .unionByName(numbers.select("type", "year").distinct().selectExpr(
                "type", "year", "0L AS n", "0 AS stored", "0 AS catalogued", "0 AS landed", "0L AS below"))
            .groupBy("type", "year", "below").agg(
                F.max("n").alias("top"),
                *[F.sum(F.when((F.col("stored") == 0) & (F.col("n") > 0), F.col(s)).otherwise(0)).alias(s)
                  for s in sources[1:]]))
    above = F.lead("below").over(Window.partitionBy("type", "year").orderBy("below"))
    runs = runs.select("type", "year", (F.col("below") + 1).alias("first"),
                       F.coalesce(above - 1, F.col("top")).alias("last"), *sources[1:])
    return runs.where("last >= first").select(
        "type", "year", F.col("first").cast("int").alias("first_number"), F.col("last").cast("int").alias("last_number"),
        *sources[1:])


def changed_reports(members: DataFrame, titles: DataFrame) -> DataFrame:
    """``id, first_landed_at, last_landed_at, changed``: reports whose last download differs from the first.

    Every member that could be stored by itself counts as a version of its report. The first and
    last versions are chosen by partial aggregation; records whose bytes are equal are dropped
    before any HTML is read, and only the others are turned into documents and compared.
    """
    def accepted(rows: DataFrame) -> DataFrame:
        records = override_titles(parsed_records(rows).where(F.col("outcome") == "accepted"), titles)
        return records.where(missing_column_col().isNull())

    version = F.struct(*MEMBER_ORDER, "content")
    ends = (accepted(members.withColumn("_content", F.col("content")))
            .withColumnRenamed("_content", "content").groupBy("id")
            .agg(F.min(version).alias("first"), F.max(version).alias("last"))
            .where(F.col("first.content") != F.col("last.content")))
    both = ends.select(F.explode(F.array(
        F.struct(F.lit(False).alias("is_last"), F.col("first").alias("v")),
        F.struct(F.lit(True).alias("is_last"), F.col("last").alias("v")))).alias("e")).select("e.is_last", "e.v.*")
    documents = to_documents(accepted(both), carry=("is_last", "landed_at"))
    document = F.struct("landed_at", *COMPARED_COLUMNS)
    pairs = documents.groupBy("id").agg(F.max(F.when(~F.col("is_last"), document)).alias("a"),
                                        F.max(F.when(F.col("is_last"), document)).alias("b"))
    differing = F.filter(F.array(*[F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c))
                                   for c in COMPARED_COLUMNS]), lambda c: c.isNotNull())
    return (pairs.select("id", F.col("a.landed_at").alias("first_landed_at"), F.col("b.landed_at").alias("last_landed_at"),
                         differing.alias("changed")).where(F.size("changed") > 0))
