"""Index upkeep: rebuild, upsert by id, and the stored flags of indexed documents."""

from __future__ import annotations

from pyspark.sql import functions as F

from sokvik.operators import index as IX

from golden import golden_docs


def _postings(ix):
    return sorted((r["term"], r["field"], r["id"], r["tf"], r["dl"], tuple(r["positions"])) for r in ix.postings.collect())


def _stats(ix):
    return sorted((r["field"], r["term"], r["df"], r["n_docs"], round(r["avg_dl"], 9)) for r in ix.stats.collect())


def test_postings_are_written_in_ranges_of_terms_without_a_second_analysis(spark, tmp_path, monkeypatch):
    rows = [(f"K{i:03}", "sou", 2001, str(i), "Barn", f"barn katt ord{i} ord{i % 7}", "") for i in range(60)]
    docs = golden_docs(spark, rows)
    monkeypatch.setattr(IX, "CUT_DOCUMENTS", 20)
    cuts = IX.term_cuts(IX.to_search_documents(docs), 8)
    assert cuts == sorted(cuts) and 1 < len(cuts) < 8
    dealt = IX.document_postings(IX.to_search_documents(docs), cuts=cuts).collect()
    assert all(r["range"] == sum(cut <= (r["term"], r["id"]) for cut in cuts) for r in dealt)
    IX.write_index(docs, str(tmp_path / "index"))
    written = IX.read_index(spark, str(tmp_path / "index")).postings
    want = IX.build_postings(IX.to_search_documents(docs))
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, want.collect()))
    files = sorted(tuple(r) for r in written.groupBy(F.input_file_name()).agg(
        F.min(F.struct("term", "id")).alias("first"), F.max(F.struct("term", "id")).alias("last")).select("first", "last").collect())
    assert len(files) > 1 and all(a[1] < b[0] for a, b in zip(files, files[1:]))
