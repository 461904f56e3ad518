"""Plan shapes of the search path and properties that must hold for any input."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sokvik.operators import index as IX
from sokvik.operators import matching as M
from sokvik.operators import results as R
from sokvik.operators.query_string import parse_query
from sokvik.session import scratch_path

from golden import golden_docs


@pytest.fixture(scope="module")
def ix(spark):
    path = scratch_path(spark, "golden-index")
    IX.write_index(golden_docs(spark), path)
    return IX.read_index(spark, path)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_term_lookup_reaches_the_scan(ix):
    plan = _plan(M.match_and(ix, ["katt", "hund"]))
    assert "PushedFilters: [In(term, [hund,katt])" in plan or "In(term, [hund,katt])" in plan
    for python in ("ArrowEvalPython", "BatchEvalPython"):
        assert python not in plan


def test_a_page_is_a_top_k(ix):
    top = R.top_page(M.match_or(ix, ["katt", "hund"]), R.relevance_order("desc"), 1)
    assert "TakeOrderedAndProject" in _plan(top)


def test_postings_do_not_depend_on_partitioning(spark):
    docs = IX.to_search_documents(golden_docs(spark))
    a = sorted(tuple(r[:5]) + (tuple(r[5]),) for r in IX.build_postings(docs.coalesce(1)).collect())
    b = sorted(tuple(r[:5]) + (tuple(r[5]),) for r in IX.build_postings(docs.repartition(13)).collect())
    assert a == b


def test_postings_are_grouped_before_the_shuffle(spark):
    plan = _plan(IX.build_postings(IX.to_search_documents(golden_docs(spark))))
    assert plan.count("Exchange hashpartitioning") == 1
    shuffled = plan[plan.index("Exchange hashpartitioning"):]
    assert "partial_collect_list" in shuffled and "partial_count" in shuffled


def test_words_are_not_stemmed_at_each_place_they_stand(spark):
    assert "regexp_replace" not in _plan(IX.build_postings(IX.to_search_documents(golden_docs(spark))))


def test_written_postings_equal_built_ones_even_if_ids_repeat(spark, monkeypatch):
    monkeypatch.setattr(IX, "TOKENS_AT_ONCE", 3)
    docs = golden_docs(spark)
    for stored in (docs, docs.unionByName(docs)):
        path = scratch_path(spark, "index")
        IX.write_index(stored, path)
        written = IX.read_index(spark, path).postings
        built = IX.build_postings(IX.to_search_documents(stored))
        assert sorted(map(str, written.collect())) == sorted(map(str, built.collect()))
        assert written.groupBy("term", "field", "id").count().where("count > 1").isEmpty()


def test_pages_partition_the_ranked_list(ix):
    ranked = R.sort_by_year_number(ix.docs)
    seen = []
    for page in (1, 2, 3):
        seen += [r["id"] for r in R.paginate(ranked, page, 3).orderBy("rank").collect()]
    assert seen == [r["id"] for r in ranked.orderBy("rank").collect()]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(list('ab åö"()|-*?~:[]0123456789') + [" OR ", " NOT ", " TO ", "title:", "year:"]),
                max_size=30))
def test_notation_parser_never_fails(pieces):
    rows = parse_query("".join(pieces))
    assert all(r["kind"] in {"words", "phrase", "prefix", "wildcard", "fuzzy", "year"} for r in rows)
    assert all(r["kind"] != "year" or r["lo"] is None or r["hi"] is None or isinstance(r["lo"], int) for r in rows)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.text("abcx", min_size=1, max_size=6)), min_size=1, max_size=30),
       st.integers(5, 40), st.integers(1, 4))
def test_fragments_cover_only_whole_tokens(tokens, size, n):
    toks = [t for _, t in tokens]
    seps = [" " * (k % 3 + 1) for k, _ in tokens] + [""]
    text = "".join(s + t for s, t in zip(seps, toks))
    marks = [t.startswith("a") for t in toks]
    frags = R.fragments_of(text, seps, toks, marks, size, n)
    assert len(frags) <= n
    assert (len(frags) > 0) == any(marks)
    for f in frags:
        assert "<em>" in f and f.replace("<em>", "").replace("</em>", "") in text


@settings(max_examples=6, deadline=None)
@given(st.lists(st.integers(0, 5), min_size=1, max_size=60), st.integers(1, 9))
def test_global_numbering_is_a_total_order(spark, scores, parts):
    rows = [(f"d{i:03d}", float(s)) for i, s in enumerate(scores)]
    df = spark.createDataFrame(rows, "id string, score double").repartition(parts)
    got = [r["id"] for r in R.sort_by_relevance(df).orderBy("rank").collect()]
    assert got == [i for i, _ in sorted(rows, key=lambda r: (-r[1], r[0]))]
