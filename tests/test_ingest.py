"""Archive and catalogue ingest on hand-made records, pages and zip files."""

from __future__ import annotations

import io
import json
import os
import zipfile
from datetime import datetime

import pandas as pd
from pyspark.sql import functions as F
from sokvik.operators import ingest as I
from sokvik.session import scratch_path
from sokvik.sources import archives as AR
from sokvik.sources.tables import ARCHIVE_MEMBER_SCHEMA, DOCUMENT_SCHEMA, PAGE_TEXT_SCHEMA

BOM = b"\xef\xbb\xbf"
T0 = datetime(2026, 1, 1)
T1 = datetime(2026, 2, 1)


def record(dok_id="x1", rm="2001", typ="sou", titel="Titel", bilaga=None, html="<p>a</p>", nummer="5",
           block=True):
    doc = {"dok_id": dok_id, "rm": rm, "nummer": nummer, "typ": typ, "titel": titel, "relaterat_id": "",
           "html": html}
    status = {"dokument": doc}
    if block:
        status["dokbilaga"] = None if bilaga == "null" else ({} if bilaga is None else {"bilaga": bilaga})
    return json.dumps({"dokumentstatus": status}, ensure_ascii=False).encode()


def members_df(spark, rows):
    return spark.createDataFrame([(f"landing/archives/{p}", m, c, t) for p, m, c, t in rows], ARCHIVE_MEMBER_SCHEMA)


def docs_df(spark, rows=()):
    return spark.createDataFrame(list(rows), DOCUMENT_SCHEMA)


def test_parse_and_attachment_rules(spark):
    # Records made up for the test, including truncated JSON and Latin-1 bytes.
    rows = [
        ("a.zip", "x1.json", BOM + record(bilaga=[{"dok_id": "x2", "fil_url": "u1"}, {"dok_id": "x1", "fil_url": "u2"},
                                                  {"dok_id": "X1", "fil_url": "u3"}]), T0),
        ("a.zip", "x2.json", record("x2", bilaga={"dok_id": "zz", "fil_url": "u1"}), T0),
        ("a.zip", "x3.json", record("x3", bilaga=[{"dok_id": "x2", "fil_url": "u1"}]), T0),
        ("a.zip", "x4.json", record("x4", bilaga=[{"dok_id": "x4", "fil_url": ""}, {"dok_id": "x4", "fil_url": "u2"}]), T0),
        ("a.zip", "x5.json", record("x5", block=False), T0),
        ("a.zip", "x6.json", record("x6", bilaga="null"), T0),
        ("a.zip", "x7.json", record("x7", typ="SOU", bilaga={"fil_url": "u"}), T0),
        ("a.zip", "x8.json", record("x8", rm="2019/20", bilaga={"fil_url": "u"}), T0),
        ("a.zip", "X9.JSON", b'{"dokumentstatus": {"dokument": {"dok_id": "x9"', T0),
        ("a.zip", "LASMIG.txt", "L\xe4s mig".encode("latin-1"), T0),
        ("a.zip", "x10.json", record("x10", bilaga={"dok_id": "x10", "fil_url": None}), T0),
    ]
    parsed = I.parsed_records(members_df(spark, rows))
    got = {r["member"]: (r["id"], r["pdf_url"], r["reason"], r["outcome"]) for r in parsed.collect()}
    assert got["x1.json"] == ("X1", "u2", None, "accepted")
    assert got["x2.json"] == ("X2", "u1", None, "accepted")
    assert got["x3.json"][2] == "no_pdf_url"
    assert got["x4.json"][2] == "no_pdf_url"
    assert got["x5.json"][2] == "no_attachment"
    assert got["x6.json"][2] == "no_attachment"
    assert got["x7.json"][3] == "filtered_type" and got["x7.json"][2] is None
    assert got["x8.json"][2] == "bad_year"
    assert got["X9.JSON"][:3] == ("X9", None, "bad_json")
    assert got["LASMIG.txt"][:3] == ("LASMIG", None, "bad_json")
    assert got["x10.json"][2] == "no_pdf_url"


def test_title_overrides_only_in_range(spark):
    rows = [(y, n) for y, n in [(1999, "1"), (2000, "2"), (2004, "3"), (2005, "4")]]
    df = spark.createDataFrame([("sou", y, n, "gammal") for y, n in rows], "type string, year int, number string, title string")
    titles = spark.createDataFrame([(f"SOU {y}:{n}", f"ny {y}") for y, n in rows], "doc_key string, title string")
    got = {r["year"]: (r["title"], r["overridden"]) for r in I.override_titles(df, titles).collect()}
    assert got == {1999: ("gammal", False), 2000: ("ny 2000", True), 2004: ("ny 2004", True), 2005: ("gammal", False)}


def test_ingest_archives_end_to_end(spark):
    # Records made up for the test; the last one is deliberately broken JSON.
    rows = [
        ("sou-2001.json.zip", "x1.json", BOM + record(bilaga={"dok_id": "x1", "fil_url": "u1"},
                                                       html="<p>ut-\nredning</p><script>s</script>"), T0),
        ("2026-dl02/sou-2001.json.zip", "x1.json", record(titel="ändrad", bilaga={"fil_url": "u9"}), T1),
        ("sou-2001.json.zip", "x2.json", record("x2", bilaga={"fil_url": "u2"}), T0),
        ("sou-2001.json.zip", "x3.json", record("x3", titel=None, nummer="6", bilaga={"fil_url": "u3"}), T0),
        ("sou-2001.json.zip", "x4.json", record("x4", typ="prop"), T0),
        ("sou-2001.json.zip", "x5.json", b"{", T0),
    ]
    members = members_df(spark, rows + [rows[2]])
    stored = docs_df(spark, [("X2", None, 2001, "5", "sou", "t", "riksdagen", "u", "gammal", "", True)])
    titles = spark.createDataFrame([("SOU 2001:5", "Ny titel")], "doc_key string, title string")
    res = I.ingest_archives(members, stored, titles)
    docs = {r["id"]: r for r in res.documents.collect()}
    assert set(docs) == {"X1"}
    assert docs["X1"]["url"] == "u1" and docs["X1"]["full_text"] == "utredning"
    assert docs["X1"]["title"] == "Ny titel" and docs["X1"]["source"] == "riksdagen" and not docs["X1"]["is_indexed"]
    rejects = {r["id"]: r["reason"] for r in res.rejects.collect()}
    assert rejects == {"X3": "null_title", "X5": "bad_json"}
    report = {(r["status"], r["reason"]): r["count"] for r in I.ingest_report(members, stored, titles).collect()}
    assert report == {("inserted", None): 1, ("skipped_repeat", None): 1, ("skipped_stored", None): 2,
                      ("rejected", "null_title"): 1, ("filtered_type", None): 1, ("rejected", "bad_json"): 1}
    assert sum(report.values()) == members.count()


def test_duplicate_candidates_fail_after_the_first(spark):
    df = spark.createDataFrame(
        [("A", T1, "p2", "m", 2001, "1", "sou", "t"), ("A", T0, "p1", "m", 2001, "1", "sou", "t"),
         ("A", T0, "p1", "m", 2001, "1", "sou", "t"), ("B", T0, "p", "m", None, "1", "sou", "t"),
         (None, T0, "p", "m", 2001, "1", "sou", "t")],
        "id string, landed_at timestamp, path string, member string, year int, number string, type string, title string")
    got = sorted((r["id"] or "", r["path"], r["reason"] or "") for r in I.validate_documents(df).collect())
    assert got == [("", "p", "null_id"), ("A", "p1", "duplicate_id"), ("A", "p2", "duplicate_id"), ("B", "p", "null_year")]


def _write_zip(path, members):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members:
            zf.writestr(name, data)
    with open(path, "wb") as fh:
        fh.write(buf.getvalue())


def test_zip_round_trip_reports_unreadable(spark):
    # Archives made up for the test; broken.zip is deliberately not a zip file.
    folder = scratch_path(spark, "zips").replace("file:", "")
    _write_zip(f"{folder}/landing/archives/sou-2001.json.zip", [("x1.json", b"1"), ("X2.JSON", b"22"), ("noext", b"")])
    with open(f"{folder}/landing/archives/broken.zip", "wb") as fh:
        fh.write(b"not a zip")
    res = AR.read_archives(spark, folder)
    got = sorted((r["path"], r["member"], r["id"], bytes(r["content"])) for r in res.members.collect())
    assert got == [("landing/archives/sou-2001.json.zip", "X2.JSON", "X2", b"22"),
                   ("landing/archives/sou-2001.json.zip", "noext", "NOEXT", b""),
                   ("landing/archives/sou-2001.json.zip", "x1.json", "X1", b"1")]
    assert [r["path"] for r in res.unreadable.collect()] == ["landing/archives/broken.zip"]


# A catalogue page made up for the test.
CATALOG = ('<html><body><a href="/sou/">Start</a><div>'
           '<a href="http://urn.example.org/resolve?urn=urn:x:1">1922:1 första serien</a> Om katter<br>\n'
           '<a href="http://urn.example.org/resolve?lang=sv&amp;urn=urn%3Ax%3A2">19?8:4</a> Fel år<br>\n'
           '<a href="http://urn.example.org/resolve?urn=urn:x:3">1950:3</a>\n  Utan sida\n<br>'
           '<a href="http://urn.example.org/resolve?urn=urn:x:4">1951:7</a> Lagrad<br>'
           '<a href="http://urn.example.org/resolve?urn=urn:x:1">1922:1 första serien</a> Om katter<br>'
           '</div></body></html>')


def test_landing_urls_keeps_fetch_history(spark):
    # Pages made up for the test, served from local files.
    folder = scratch_path(spark, "pages").replace("file:", "")
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/a.html", "w", encoding="utf-8") as fh:
        fh.write("<a href='x.pdf'>PDF</a>")
    urls = spark.createDataFrame([(f"file://{folder}/a.html",), (f"file://{folder}/saknas.html",)], "url string")
    landing = scratch_path(spark, "landing")
    assert AR.land_urls(urls, landing, partitions=2) == 2
    assert AR.land_urls(urls, landing, partitions=2) == 2
    rows = spark.read.parquet(landing).collect()
    ok = [r for r in rows if r["error"] is None]
    assert len(rows) == 4 and len(ok) == 2
    assert all(bytes(r["content"]) == b"<a href='x.pdf'>PDF</a>" for r in ok)


def test_only_one_whole_json_object_counts(spark):
    # Texts made up for the test, most of them deliberately damaged.
    cases = {'{"a": 1}': True, ' {"a": {"b": [1, "x"]}}\n': True, "{}": True, '{"a": 1, "a": 2}': True,
             '{"a": 1} xyz': False, '{"a": 1}{"b": 2}': False, '{"a": 1}, {"b": 2}': False, "{'a': 1}": False,
             '{"a": 1}] x': False, '{"a": 1}} x': False, '{"a": 1': False, "[1]": False, '"a"': False, "1": False,
             "null": False, "": False, '{"a": 1}, "b": 2': False}
    df = spark.createDataFrame([(t,) for t in [*cases, None]], "t string")
    got = {r["t"]: r["ok"] for r in df.select("t", AR.is_json_object(F.col("t")).alias("ok")).collect()}
    assert got == cases | {None: False}


def test_a_large_archive_is_passed_on_in_parts(monkeypatch):
    monkeypatch.setattr(AR, "UNPACKED_AT_ONCE", 250)
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as zf:
        for i in range(7):
            zf.writestr(f"m{i}.json", b"x" * 100)
    parts = list(AR._unzip_batches("/landing")([pd.DataFrame({"path": ["/landing/a.zip"], "content": [packed.getvalue()]})]))
    assert [len(p) for p in parts] == [3, 3, 1]
    assert [m for p in parts for m in p["member"]] == [f"m{i}.json" for i in range(7)]
