"""The simple analyser: lower-cased tokens, no stop words, no stems; kept with the index."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sokvik.operators import index as IX
from sokvik.operators import matching as M
from sokvik.operators import results as R
from sokvik.session import scratch_path

from golden import golden_docs


@pytest.fixture(scope="module")
def simple(spark):
    path = scratch_path(spark, "simple-index")
    IX.write_index(golden_docs(spark), path, analyzer="simple")
    return IX.read_index(spark, path)


def ids(df):
    return sorted(r["id"] for r in df.select("id").collect())


def test_simple_index_matches_surface_forms(simple):
    assert simple.analyzer == "simple"
    assert ids(M.match_term(simple, "katt")) == ["G3"]
    assert ids(M.match_term(simple, "Katter")) == ["G1"]
    assert ids(M.match_term(simple, "i")) == ["G1"]
    assert ids(M.match_phrase(simple, "katter i träd")) == ["G1"]
    assert ids(M.match_phrase(simple, "katter träd")) == []
    g1 = {r["term"] for r in simple.postings.where((F.col("id") == "G1") & (F.col("field") == "full_text")).collect()}
    assert g1 == {"katter", "i", "träd"}


def test_simple_highlighting(simple):
    frags = R.highlight_fragments(simple.docs, ["katter"], analyzer="simple").collect()
    assert [(r["id"], r["fragment"]) for r in frags] == [("G1", "<em>katter</em> i träd")]
