"""The search box notation and many requests at once, against single-request search."""

from __future__ import annotations

import pytest
from sokvik.operators import index as IX
from sokvik.operators.query_string import parse_query
from sokvik.session import scratch_path

from golden import golden_docs


def clauses(q):
    out = {}
    for r in parse_query(q):
        out.setdefault((r["clause"], r["neg"]), []).append((r["kind"], r["field"], r["text"], r["slop"], r["lo"], r["hi"]))
    return out


def test_notation():
    assert clauses("veterinär (katt OR havsörn)") == {
        (0, False): [("words", None, "veterinär", None, None, None)],
        (1, False): [("words", None, "katt", None, None, None), ("words", None, "havsörn", None, None, None)]}
    assert clauses("year:[1970 TO 1976] personnummer | integritet")[(0, False)] == [("year", None, None, None, 1970, 1976)]
    assert clauses("katt NOT hund -fisk")[(1, True)] == [("words", None, "hund", None, None, None)]
    assert clauses('"fysisk integritet"~5') == {(0, False): [("phrase", None, "fysisk integritet", 5, None, None)]}
    assert clauses("title:(polis OR domstol)")[(0, False)][1] == ("words", "title", "domstol", None, None, None)
    assert clauses("TRIST~")[(0, False)] == [("fuzzy", None, "TRIST", 2, None, None)]
    assert clauses("tjäl* f?ord*")[(1, False)] == [("wildcard", None, "f?ord*", None, None, None)]
    assert clauses('"obalanserat citat') == {(0, False): [("phrase", None, "obalanserat citat", 0, None, None)]}
    assert parse_query(None) == [] and parse_query("   ") == []


@pytest.fixture(scope="module")
def ix(spark):
    path = scratch_path(spark, "golden-index")
    IX.write_index(golden_docs(spark), path)
    return IX.read_index(spark, path)


def _stored_mb(spark) -> float:
    import os

    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    return sum(os.path.getsize(os.path.join(top, name)) for top, _, names in os.walk(folder) for name in names) / 1e6
