"""Citations, numbering gaps, changed downloads and decade keywords, against small cases and plain Python."""

from __future__ import annotations

import re
from collections import defaultdict

from sokvik.functions import text as X
from sokvik.operators import reports as R
from sokvik.sources.tables import DOCUMENT_SCHEMA, TITLE_OVERRIDE_SCHEMA, read_documents

from test_ingest import BOM, T0, T1, members_df, record

import pytest


def reports(spark, rows):
    """Stored documents made up for a test, from ``id, type, year, number, text``."""
    return spark.createDataFrame([(i, None, y, n, t, "", "riksdagen", "", text, "", True) for i, t, y, n, text in rows],
                                 DOCUMENT_SCHEMA)


def test_citations_of_made_up_reports(spark):
    docs = reports(spark, [
        ("A", "sou", 2007, "12 del 2", "Se SOU 2007:012, sou 2007:1 och (Ds  1998:4). SOU 2007:1;SOU 2007:1"),
        ("B", "sou", 2007, "1", "xSOU 2007:12 SOU 2007:12a SOU 2007:12345 SOU2007:12 SOU 207:1 DS\n2007:0"),
        ("C", "sou", 2007, "12", "SOU 2007:12 SOU 2007:13"),
        ("D", "ds", 2007, None, None),
        ("E", "SOU", 2007, "1", ""),
    ])
    got = {tuple(r) for r in R.report_citations(docs).collect()}
    assert got == {("A", "sou", 2007, 1, 3, 1), ("A", "ds", 1998, 4, 1, 0), ("B", "ds", 2007, 0, 1, 0),
                   ("C", "sou", 2007, 13, 1, 0)}


def leading(number):
    found = re.match("[0-9]+", number or "")
    return int(found[0]) if found and int(found[0]) < 2**31 else None


def missing(stored, catalogued, landed):
    """Missing runs by looking at every number."""
    sources = [{(t, y, leading(n)) for t, y, n in rows if None not in (t, y, leading(n))} for rows in (stored, catalogued, landed)]
    top = defaultdict(int)
    for t, y, n in set().union(*sources):
        top[t, y] = max(top[t, y], n)
    out = set()
    for (t, y), last in top.items():
        run = []
        for n in range(1, last + 2):
            if n <= last and (t, y, n) not in sources[0]:
                run.append(n)
            elif run:
                out.add((t, y, run[0], run[-1], *[sum((t, y, m) in s for m in run) for s in sources[1:]]))
                run = []
    return out


@pytest.mark.parametrize("stored, catalogued, landed", [
    ([("sou", 2001, "2"), ("sou", 2001, "5 del 1"), ("sou", 2001, "5 del 2"), ("ds", 2001, "x"), ("ds", None, "4")],
     [("sou", 2001, "1"), ("sou", 2001, "01"), ("sou", 2001, "9"), ("sou", 1950, "3 första serien")],
     [("sou", 2001, "3"), ("sou", 2001, "1"), ("ds", 2001, "1"), ("sou", 2001, "99999999999")]),
    ([("sou", 2001, "0"), ("sou", 2001, "1")], [], []),
    ([], [("sou", 2001, "0")], [("ds", 2002, "2"), ("ds", 2002, "2")]),
    ([], [], []),
])
def test_missing_runs(spark, stored, catalogued, landed):
    frames = [spark.createDataFrame(rows, "type string, year int, number string") for rows in (stored, catalogued, landed)]
    got = [tuple(r) for r in R.missing_reports(*frames).collect()]
    assert len(got) == len(set(got)) and set(got) == missing(stored, catalogued, landed)


def test_a_very_high_number_is_one_run(spark):
    stored = spark.createDataFrame([("sou", 2001, "2147483647")], "type string, year int, number string")
    got = R.missing_reports(stored, stored.limit(0), stored).collect()
    assert [tuple(r) for r in got] == [("sou", 2001, 1, 2147483646, 0, 0)]


def test_changed_downloads(spark):
    # Records made up for the test; x4's last download is cut short and so no version of it.
    file = {"fil_url": "u"}
    rows = [
        ("a.zip", "x1.json", record(bilaga=file), T0), ("b.zip", "x1.json", record(bilaga=file, titel="Ny", html="<b>b</b>"), T1),
        ("a.zip", "x2.json", record("x2", bilaga=file), T0), ("b.zip", "x2.json", BOM + record("x2", bilaga=file), T1),
        ("a.zip", "x3.json", record("x3", bilaga=file), T0), ("b.zip", "x3.json", record("x3", bilaga=file, titel="Ny"), T0),
        ("c.zip", "x3.json", record("x3", bilaga=file), T1),
        ("a.zip", "x4.json", record("x4", bilaga=file), T0), ("b.zip", "x4.json", record("x4", bilaga=file, titel="Ny")[:-2], T1),
        ("a.zip", "x5.json", record("x5", bilaga=file, nummer="7"), T0), ("b.zip", "X5.json", record("X5", bilaga=file), T0),
        ("b.zip", "X5.json", record("X5", bilaga=file), T0),
        ("a.zip", "x6.json", record("x6", bilaga=file, rm="2003"), T0), ("b.zip", "x6.json", record("x6", bilaga=file, rm="2003", titel="Ny"), T1),
    ]
    titles = spark.createDataFrame([("SOU 2003:5", "Annan titel")], TITLE_OVERRIDE_SCHEMA)
    got = {r["id"]: (r["first_landed_at"], r["last_landed_at"], r["changed"]) for r in
           R.changed_reports(members_df(spark, rows), titles).collect()}
    assert got == {"X1": (T0, T1, ["full_text", "title"]), "X5": (T0, T0, ["number"])}


def test_leading_numbers(spark):
    rows = spark.createDataFrame([("12 del 2",), ("010",), (" 1",), ("",), (None,), ("99999999999",)], "n string")
    assert [r[0] for r in rows.select(X.leading_number_col(rows["n"])).collect()] == [12, 10, None, None, None, None]
