"""Page texts of PDF files made up for the tests."""

from __future__ import annotations

import zlib

from sokvik.plans import ingest_jobs
from sokvik.session import scratch_path
from sokvik.sources.tables import REMOTE_FILE_SCHEMA, read_table

FONT = b"<< /Type /Font /Subtype /Type1 /BaseFont /Helvetica /Encoding /WinAnsiEncoding >>"


def pdf(*contents: bytes, font: bytes = FONT, packed: bool = False, extra: bytes = b"") -> bytes:
    """A PDF with one page for each content stream; its page objects stand in reverse order."""
    kids = b" ".join(b"%d 0 R" % (10 + 2 * i) for i in range(len(contents)))
    parts = [b"%PDF-1.4", b"1 0 obj << /Type /Catalog /Pages 2 0 R >> endobj", b"3 0 obj " + font + b" endobj",
             b"2 0 obj << /Type /Pages /Kids [" + kids + b"] /Resources << /Font << /F1 3 0 R >> >> >> endobj"]
    for i, content in reversed(list(enumerate(contents))):
        data = zlib.compress(content) if packed else content
        head = b"/Filter /FlateDecode " if packed else b""
        parts += [b"%d 0 obj << /Type /Page /Parent 2 0 R /Contents %d 0 R >> endobj" % (10 + 2 * i, 11 + 2 * i),
                  b"%d 0 obj << %s/Length %d >>\nstream\n" % (11 + 2 * i, head, len(data)) + data + b"\nendstream endobj"]
    return b"\n".join([*parts, b"trailer << /Root 1 0 R " + extra + b">>", b"startxref", b"0", b"%%EOF"])


def test_pages_of_made_up_files(spark):
    lines = "BT /F1 9 Tf 11 TL 40 800 Td (Små ord ) Tj T* ( \\(a\\) \\345 \\\\) Tj T* [(bar) -20 (n-)] TJ ET".encode("cp1252")
    upwards = b"BT /F1 9 Tf 40 100 Td (under) Tj 0 50 Td (h\xf6ger) Tj -20 0 Td (till ) Tj ET q 1 0 0 1 0 700 cm BT /F1 9 Tf <C5> Tj ET Q"
    files = {
        "a": pdf(lines, b"", upwards), "b": pdf(lines, packed=True), "cut": pdf(lines)[:-180], "locked": pdf(lines, extra=b"/Encrypt 9 0 R"),
        "codes": pdf(lines, font=FONT.replace(b"Type1", b"Type0")), "page": b"<html>%PDF-</html>", "empty": b"", "head": b"%PDF-1.4",
    }
    base = scratch_path(spark, "files")
    spark.createDataFrame([(u, bytearray(c)) for u, c in files.items()] + [("none", None)], REMOTE_FILE_SCHEMA).write.parquet(f"{base}/remote_files.parquet")
    rejects = scratch_path(spark, "rejects")
    got = {tuple(r) for r in ingest_jobs.extract_page_texts_into(spark, base, scratch_path(spark, "texts"), rejects).collect()}
    text = "Små ord \n (a) å \\\nbarn-\n"
    assert got == {("a", 1, text), ("a", 2, ""), ("a", 3, "Å\ntill höger\nunder\n"), ("b", 1, text)}
    set_aside = {r["url"]: r["reason"] for r in spark.read.parquet(rejects).collect()}
    assert set(set_aside) == {"cut", "locked", "codes", "head"} and all(set_aside.values())


def test_downloaded_files(spark, small_dir):
    pdfs = {r["url"]: bytes(r["content"]) for r in read_table(spark, small_dir, "remote_files").collect() if (r["content"] or b"").startswith(b"%PDF-")}
    rows = ingest_jobs.extract_page_texts(spark, small_dir).collect()
    assert {r["pdf_url"] for r in rows} == set(pdfs)
    for r in rows:
        assert all(line.replace("(", "\\(").replace(")", "\\)").encode("cp1252") in pdfs[r["pdf_url"]] for line in r["text"].splitlines())
