"""Ordering, paging, facets, highlighting and whole requests on the golden corpus."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from sokvik.operators import index as IX
from sokvik.operators import matching as M
from sokvik.operators import results as R
from sokvik.session import scratch_path

from golden import golden_docs


@pytest.fixture(scope="module")
def ix(spark):
    path = scratch_path(spark, "golden-index")
    IX.write_index(golden_docs(spark), path)
    return IX.read_index(spark, path)


def ranked_ids(df):
    return [r["id"] for r in df.orderBy("rank").collect()]


def test_default_order_and_title_order(ix):
    assert ranked_ids(R.sort_by_year_number(ix.docs)) == ["G6", "G5", "G4", "G2", "G3", "G7", "G1"]
    assert ranked_ids(R.sort_by_title(ix.docs, "asc")) == ["G6", "G3", "G1", "G2", "G7", "G4", "G5"]
    with pytest.raises(ValueError):
        R.sort_by_title(ix.docs, "ASC")


def test_page_past_the_end_shows_the_last_page(ix):
    page = R.paginate(R.sort_by_year_number(ix.docs), 99, 3).collect()
    assert [(r["rank"], r["id"], r["page"]) for r in page] == [(7, "G1", 3)]
    with pytest.raises(ValueError):
        R.paginate(R.sort_by_year_number(ix.docs), 0, 3)


def test_global_rank_matches_a_window_rank(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        F.col("id").cast("string").alias("id"), (F.col("id") % 37).cast("double").alias("score"))
    ours = {r["id"]: r["rank"] for r in R.sort_by_relevance(df).collect()}
    w = Window.orderBy(F.round("score", 6).desc(), F.col("id").asc())
    ref = {r["id"]: r["r"] for r in df.select("id", F.row_number().over(w).alias("r")).collect()}
    assert ours == ref


def test_fragments_group_escape_and_rank():
    text = "<b>katt</b> " + "x " * 80 + "katter och katt " + "y " * 80 + "kattens"
    toks = __import__("re").findall(r"\w+", text)
    seps = __import__("re").split(r"\w+", text)
    marks = [t.lower().startswith("katt") for t in toks]
    frags = R.fragments_of(text, seps, toks, marks, 150, 2)
    assert len(frags) == 2
    assert frags[0].startswith("b&gt;<em>katt</em>&lt;/b&gt;") or "<em>katt</em>" in frags[0]
    assert all("<b>" not in f for f in frags)
    assert R.fragments_of("abc", ["", ""], ["abc"], [False], 150, 4) == []


def test_highlight_title_and_fragments(ix):
    terms = M.analyse_words(ix.spark, ["katt"])
    t = {r["id"]: (r["title_html"], r["marked"]) for r in R.highlight_title(ix.docs, terms).collect()}
    assert t["G1"] == ("<em>Katter</em>", True)
    assert t["G3"] == ("Hundar", False)
    f = {(r["id"], r["fragment_no"]): r["fragment"] for r in R.highlight_fragments(ix.docs, terms).collect()}
    assert f == {("G1", 1): "<em>katter</em> i träd", ("G3", 1): "veterinär hund <em>katt</em>"}


def test_project_and_parents(ix, spark):
    rows = {r["id"]: r for r in R.project_hits(M.match_all(ix), ix.docs).collect()}
    assert rows["G6"]["is_appendix"] and not rows["G1"]["is_appendix"]
    assert "full_text" not in R.project_hits(M.match_all(ix), ix.docs).columns
    parents = R.link_parent_documents(golden_docs(spark)).collect()
    assert [(r["id"], r["parent_id"], r["parent_title"]) for r in parents] == [("G6", "G4", "Ärenden om integritet")]


def _python_fragments(text, terms, size=150, n=4):
    import html

    import regex

    from test_text_analysis import _python_stem

    spans = [(m.start(), m.end()) for m in regex.finditer(r"[\p{L}\p{M}\p{N}]+", text)]
    marks = [_python_stem(text[s:e].lower()) in terms for s, e in spans]
    if not any(marks):
        return []
    groups = {}
    for (s, e), mk in zip(spans, marks):
        groups.setdefault(s // size, []).append((s, e, mk))
    scored = sorted(((-sum(m for _, _, m in g), k) for k, g in groups.items() if any(m for _, _, m in g)))[:n]
    out = []
    for _, k in sorted(scored, key=lambda x: x[1]):
        g = groups[k]
        pos, pieces = g[0][0], []
        for s, e, mk in g:
            if mk:
                pieces += [html.escape(text[pos:s]), "<em>" + html.escape(text[s:e]) + "</em>"]
                pos = e
        pieces.append(html.escape(text[pos:g[-1][1]]))
        out.append("".join(pieces).replace("&#x27;", "'"))
    return out
