"""A seven-document golden corpus with Swedish words, used by matching and result tests."""

from __future__ import annotations

from pyspark.sql import SparkSession

from sokvik.sources.tables import DOCUMENT_SCHEMA

# Documents made up for the tests: id, type, year, number, title, full_text, related_id.
GOLDEN = [
    ("G1", "sou", 1922, "1 första serien", "Katter", "katter i träd", ""),
    ("G2", "sou", 1975, "10", "Polis och domstol", "fysisk integritet och personnummer", ""),
    ("G3", "sou", 1975, "9", "Hundar", "veterinär hund katt", ""),
    ("G4", "ds", 2007, "2", "Ärenden om integritet", "fysisk och personlig integritet", ""),
    ("G5", "sou", 2007, "100", "Åtgärder", "rymdforskning vid fjordarna", ""),
    ("G6", "ds", 2020, "1", "Bilaga", "trist tröst hund", "G4"),
    ("G7", "sou", 1972, "3", "Zoner", "havsörn", ""),
]


def golden_docs(spark: SparkSession, rows=GOLDEN):
    data = [(i, None, y, n, t, ti, "riksdagen", f"https://example.org/{i}.pdf", body, rel, True)
            for i, t, y, n, ti, body, rel in rows]
    return spark.createDataFrame(data, DOCUMENT_SCHEMA)
