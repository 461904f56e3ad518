"""Matching, scoring and boolean combination on the golden corpus."""

from __future__ import annotations

import itertools
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sokvik.operators import index as IX
from sokvik.operators import matching as M
from sokvik.session import scratch_path

from golden import golden_docs


@pytest.fixture(scope="module")
def ix(spark):
    path = scratch_path(spark, "golden-index")
    IX.write_index(golden_docs(spark), path)
    return IX.read_index(spark, path)


def ids(df):
    return sorted(r["id"] for r in df.select("id").collect())


@pytest.mark.parametrize("call,expected", [
    (lambda ix: M.match_term(ix, "katt"), ["G1", "G3"]),
    (lambda ix: M.match_term(ix, "KATTER"), ["G1", "G3"]),
    (lambda ix: M.match_term(ix, "G4"), ["G4"]),
    (lambda ix: M.match_term(ix, "och"), []),
    (lambda ix: M.match_and(ix, ["katt", "hund"]), ["G3"]),
    (lambda ix: M.match_and(ix, ["polis", "personnummer"]), ["G2"]),
    (lambda ix: M.match_and(ix, ["och", "i"]), []),
    (lambda ix: M.match_or(ix, ["katt", "hund"]), ["G1", "G3", "G6"]),
    (lambda ix: M.match_not(ix, "katt", "hund"), ["G1"]),
    (lambda ix: M.match_not(ix, None, "hund"), ["G1", "G2", "G4", "G5", "G7"]),
    (lambda ix: M.match_group(ix, ["veterinär"], ["katt", "havsörn"], []), ["G3"]),
    (lambda ix: M.match_group(ix, [], [], ["hund"]), ["G1", "G2", "G4", "G5", "G7"]),
    (lambda ix: M.match_group(ix, ["veterinär"], ["och"], []), ["G3"]),
    (lambda ix: M.match_group(ix, [], ["och"], ["hund"]), ["G1", "G2", "G4", "G5", "G7"]),
    (lambda ix: M.match_phrase(ix, "katter i träd"), ["G1"]),
    (lambda ix: M.match_phrase(ix, "katter träd"), []),
    (lambda ix: M.match_phrase(ix, "i"), []),
    (lambda ix: M.match_proximity(ix, "fysisk integritet", 1), ["G2"]),
    (lambda ix: M.match_proximity(ix, "fysisk integritet", 2), ["G2", "G4"]),
    (lambda ix: M.match_proximity(ix, "integritet fysisk", 2), ["G2"]),
    (lambda ix: M.match_proximity(ix, "fysisk integritet", 0), ["G2"]),
    (lambda ix: M.match_wildcard(ix, "tr?st"), ["G6"]),
    (lambda ix: M.match_prefix(ix, "rymd"), ["G5"]),
    (lambda ix: M.match_wildcard(ix, "f?ord*"), ["G5"]),
    (lambda ix: M.match_wildcard(ix, "100%"), []),
    (lambda ix: M.match_in_field(ix, "title", ["polis", "domstol"], "OR"), ["G2"]),
    (lambda ix: M.match_in_field(ix, "full_text", ["polis"], "OR"), []),
    (lambda ix: M.match_exact(ix, "year", 2007), ["G4", "G5"]),
    (lambda ix: M.match_exact(ix, "type", "DS"), []),
    (lambda ix: M.match_range(ix, 1970, 1976), ["G2", "G3", "G7"]),
    (lambda ix: M.match_range(ix, 1975, 1975, include_lo=False), []),
    (lambda ix: M.match_range(ix, None, 1930), ["G1"]),
    (lambda ix: M.match_range(ix, 2000, 1990), []),
    (lambda ix: M.match_fuzzy(ix, "katr", 1), ["G1", "G3"]),
    (lambda ix: M.match_fuzzy(ix, "takt", 1), []),
    (lambda ix: M.match_regex(ix, "h[a-z]+"), ["G3", "G6"]),
    (lambda ix: M.match_regex(ix, "h.+"), ["G3", "G6", "G7"]),
    (lambda ix: M.match_exists(ix, "related_id"), ["G1", "G2", "G3", "G4", "G5", "G6", "G7"]),
    (lambda ix: M.match_exists(ix, "urn"), []),
])
def test_golden_matches(ix, call, expected):
    assert ids(call(ix)) == expected


def test_year_range_with_or_group(ix):
    rng = M.match_range(ix, 1970, 1976)
    words = M.match_or(ix, ["personnummer", "integritet"])
    assert ids(rng.join(words.select("id"), "id", "left_semi")) == ["G2"]


def test_laws_between_matchers(ix):
    words = ["fysisk", "integritet"]
    phrase = set(ids(M.match_phrase(ix, "fysisk integritet")))
    prox = set(ids(M.match_proximity(ix, "fysisk integritet", 3)))
    both = set(ids(M.match_and(ix, words)))
    either = set(ids(M.match_or(ix, words)))
    assert phrase <= prox <= both <= either


def test_best_field_boost_and_bm25(ix, spark):
    best = M.score_best_field(M.score_bm25(ix, ["integritet"])).collect()
    by_id = {r["id"]: r for r in best}
    assert by_id["G4"]["best_field"] == "title"
    raw = {(r["id"], r["field"]): r["score"] for r in M.score_bm25(ix, ["integritet"]).collect()}
    st = ix.stats.where((F.col("term") == "integritet") & (F.col("field") == "full_text")).first()
    n, df, avg = st["n_docs"], st["df"], st["avg_dl"]
    idf = math.log(1 + (n - df + 0.5) / (df + 0.5))
    g2 = ix.postings.where((F.col("id") == "G2") & (F.col("term") == "integritet") & (F.col("field") == "full_text")).first()
    expect = idf * g2["tf"] * 2.2 / (g2["tf"] + 1.2 * (0.25 + 0.75 * g2["dl"] / avg))
    assert raw[("G2", "full_text")] == pytest.approx(expect)
    assert by_id["G4"]["score"] == pytest.approx(3 * raw[("G4", "title")])


def test_and_scores_are_sums_of_term_scores(ix):
    a = {r["id"]: r["score"] for r in M.match_term(ix, "katt").collect()}
    b = {r["id"]: r["score"] for r in M.match_term(ix, "hund").collect()}
    both = {r["id"]: r["score"] for r in M.match_and(ix, ["hund", "katt"]).collect()}
    assert both["G3"] == pytest.approx(a["G3"] + b["G3"])


def test_boost_scales_scores(ix):
    base = {r["id"]: r["score"] for r in M.match_term(ix, "katt").collect()}
    boosted = {r["id"]: r["score"] for r in M.boost_matches(M.match_term(ix, "katt"), 2.5).collect()}
    assert boosted.keys() == base.keys()
    assert all(boosted[k] == pytest.approx(2.5 * base[k]) for k in base)
    with pytest.raises(ValueError):
        M.boost_matches(M.match_term(ix, "katt"), 0)


def test_bad_arguments_raise(ix):
    with pytest.raises(ValueError):
        M.match_term(ix, "två ord")
    with pytest.raises(ValueError):
        M.match_regex(ix, "(")
    with pytest.raises(ValueError):
        M.match_prefix(ix, "")


def test_postings_laws(ix):
    rows = ix.postings.collect()
    assert all(len(r["positions"]) == r["tf"] for r in rows)
    dl = {}
    for r in rows:
        dl.setdefault((r["field"], r["id"]), [0, r["dl"]])[0] += r["tf"]
    assert all(total == d for total, d in dl.values())
    g1 = {r["term"]: r["positions"] for r in rows if r["id"] == "G1" and r["field"] == "full_text"}
    assert g1 == {"katt": [0], "träd": [2]}


def _spreads_by_trying_all(lists):
    """``closest_spreads`` from every choice of distinct positions."""
    best = {x: None for x in lists[0][1]}
    for choice in itertools.product(*[pos for _, pos in lists]):
        if len(set(choice)) == len(choice):
            at = [x - q for x, (q, _) in zip(choice, lists)]
            spread = max(at) - min(at)
            if best[choice[0]] is None or spread < best[choice[0]]:
                best[choice[0]] = spread
    return [best[x] for x in sorted(best)]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 2), min_size=1, max_size=4), st.data())
def test_closest_spreads_equal_every_choice(terms, data):
    owners = data.draw(st.lists(st.sampled_from(terms), min_size=1, max_size=12))
    positions = {t: [i for i, owner in enumerate(owners) if owner == t] for t in terms}
    offsets = sorted(data.draw(st.sets(st.integers(0, 6), min_size=len(terms), max_size=len(terms))))
    lists = [(q, positions[t]) for q, t in zip(offsets, terms)]
    if all(pos for _, pos in lists):
        found = [None if s >= M.FAR else int(s) for s in M.closest_spreads(lists)]
        assert found == _spreads_by_trying_all(lists)
