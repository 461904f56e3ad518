"""Full-text matching, BM25 scoring and boolean combination over a ``SearchIndex``.

Every matcher returns a *match set*: a DataFrame ``(id, score)`` with one row per document.
Query words are analysed with the same expressions as documents (lower case, stop words,
Swedish stems). The analysed query is a handful of strings, so it is held on the driver and
pushed into the postings scan as an ``IN`` / ``StartsWith`` filter; the postings themselves never
leave the executors. Small per-query tables (query terms, statistics of those terms) have a
size bounded by the query and are broadcast; anything that grows with the corpus is joined
with the planner's size-checked choice.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sokvik.functions import analysis as A
from sokvik.operators.index import FIELD_BOOSTS, KEYWORD_FIELDS, TEXT_FIELDS, SearchIndex

K1 = 1.2
B = 0.75

MATCH_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("score", T.DoubleType()),
])

# Field priority for equal boosted scores: title, then identifier, then body.
FIELD_PRIORITY = {"title": 3, "id_year_number": 2, "full_text": 1}


def empty_matches(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], MATCH_SCHEMA)


# ---------------------------------------------------------------------------------------------
# Query analysis (bounded by the query's size)


def analyse_text(spark: SparkSession, text: str, analyzer: str = "swedish") -> list[tuple[str, str, int]]:
    """``(token, term_or_None, position)`` per token of ``text``; stop words get ``None``.

    Uses the document analyser on a one-row DataFrame, so query and documents agree.
    """
    df = spark.createDataFrame([(text,)], "t string")
    stop = list(A.stop_words(analyzer))
    rows = (
        df.select(F.posexplode(A.lower_tokens(F.col("t"))).alias("pos", "token"))
        .select("pos", "token",
                F.when(F.col("token").isin(stop), F.lit(None)).otherwise(A.term_of(F.col("token"), analyzer)).alias("stem"))
        .collect()
    )
    return sorted((r["token"], r["stem"], r["pos"]) for r in rows)


def analyse_words(spark: SparkSession, words, analyzer: str = "swedish") -> list[str]:
    """Distinct terms of single-token query words, stop words dropped, in first-seen order.

    A word that is not exactly one token raises ``ValueError``.
    """
    words = [words] if isinstance(words, str) else list(words)
    if not words:
        return []
    df = spark.createDataFrame(list(enumerate(words)), "i int, w string")
    stop = list(A.stop_words(analyzer))
    toks = A.lower_tokens(F.col("w"))
    rows = df.select(
        "i", "w", F.size(toks).alias("n"),
        F.when(F.get(toks, 0).isin(stop), F.lit(None)).otherwise(A.term_of(F.get(toks, 0), analyzer)).alias("stem"),
    ).collect()
    out: list[str] = []
    for r in sorted(rows, key=lambda r: r["i"]):
        if r["n"] != 1:
            raise ValueError(f"not a single word: {r['w']!r}")
        if r["stem"] is not None and r["stem"] not in out:
            out.append(r["stem"])
    return out


_STOP_STEMS: dict[str, set[str]] = {}


def stop_word_stems(spark: SparkSession, analyzer: str = "swedish") -> set[str]:
    """Terms of the stop words themselves (stop-word tokens never reach the postings)."""
    if analyzer not in _STOP_STEMS:
        words = A.stop_words(analyzer)
        df = spark.createDataFrame([(w,) for w in words], "w string")
        _STOP_STEMS[analyzer] = {r[0] for r in df.select(A.term_of(F.col("w"), analyzer)).collect()} if words else set()
    return _STOP_STEMS[analyzer]


def _boost_col(field: Column, boosts: dict[str, float]) -> Column:
    expr = None
    for f, b in boosts.items():
        expr = F.when(field == f, F.lit(float(b))) if expr is None else expr.when(field == f, F.lit(float(b)))
    return expr.otherwise(F.lit(1.0))


def _priority_col(field: Column) -> Column:
    expr = None
    for f, p in FIELD_PRIORITY.items():
        expr = F.when(field == f, F.lit(p)) if expr is None else expr.when(field == f, F.lit(p))
    return expr.otherwise(F.lit(0))


def bm25_col(tf: Column, dl: Column, df: Column, n_docs: Column, avg_dl: Column,
             k1: float = K1, b: float = B) -> Column:
    idf = F.log(1.0 + (n_docs - df + 0.5) / (df + 0.5))
    return idf * tf * (k1 + 1.0) / (tf + k1 * (1.0 - b + b * dl / avg_dl))


# ---------------------------------------------------------------------------------------------
# Scoring


def score_bm25(ix: SearchIndex, terms: list[str], fields=TEXT_FIELDS) -> DataFrame:
    """``id, field, term, score``: BM25 of each analysed term in each field holding it.

    The statistics come from the whole index, never from a filtered hit list.
    """
    if not terms:
        return ix.spark.createDataFrame([], "id string, field string, term string, score double")
    p = ix.postings.where(F.col("term").isin(terms) & F.col("field").isin(list(fields)))
    s = ix.stats.where(F.col("term").isin(terms))
    j = p.join(F.broadcast(s), ["field", "term"])
    return j.select("id", "field", "term",
                    bm25_col(F.col("tf"), F.col("dl"), F.col("df"), F.col("n_docs"), F.col("avg_dl")).alias("score"))


def score_best_field(scores: DataFrame, boosts: dict[str, float] | None = None) -> DataFrame:
    """``id, term, score, best_field``: the best boosted field per document and term."""
    boosts = FIELD_BOOSTS if boosts is None else boosts
    best = F.max(F.struct((F.col("score") * _boost_col(F.col("field"), boosts)).alias("s"),
                          _priority_col(F.col("field")).alias("p"), F.col("field").alias("f")))
    return (scores.groupBy("id", "term").agg(best.alias("b"))
            .select("id", "term", F.col("b.s").alias("score"), F.col("b.f").alias("best_field")))


def term_scores(ix: SearchIndex, terms: list[str], boosts=None) -> DataFrame:
    """``id, term, score``: match_term's score for each analysed term."""
    return score_best_field(score_bm25(ix, terms), boosts).select("id", "term", "score")


def boost_matches(matches: DataFrame, factor: float) -> DataFrame:
    """Scale one clause's scores by a positive factor."""
    if not factor > 0:
        raise ValueError("boost factor must be positive")
    return matches.select("id", (F.col("score") * float(factor)).alias("score"))


# ---------------------------------------------------------------------------------------------
# Term matchers


def match_all(ix: SearchIndex) -> DataFrame:
    return ix.docs.select("id", F.lit(1.0).alias("score"))


def match_term(ix: SearchIndex, word: str) -> DataFrame:
    """Documents holding one analysed word in any text field, scored by the best field."""
    terms = analyse_words(ix.spark, [word], ix.analyzer)
    if not terms:
        return empty_matches(ix.spark)
    return term_scores(ix, terms).select("id", "score")


def _combine(ix: SearchIndex, words, require_all: bool, terms: list[str] | None = None) -> DataFrame:
    terms = analyse_words(ix.spark, words, ix.analyzer) if terms is None else terms
    if not terms:
        return empty_matches(ix.spark)
    agg = term_scores(ix, terms).groupBy("id").agg(F.sum("score").alias("score"), F.count("*").alias("n"))
    if require_all:
        agg = agg.where(F.col("n") == len(terms))
    return agg.select("id", "score")


def match_and(ix: SearchIndex, words, terms: list[str] | None = None) -> DataFrame:
    """Every word must match, each in any field; scores add. ``terms``: already analysed words."""
    return _combine(ix, words, True, terms)


def match_or(ix: SearchIndex, words) -> DataFrame:
    """At least one word must match; scores of matching words add."""
    return _combine(ix, words, False)


def match_not(ix: SearchIndex, keep: str | None, exclude: str) -> DataFrame:
    """``keep NOT exclude``; a bare negation (``keep`` None) starts from every document."""
    base = match_all(ix) if keep is None else match_term(ix, keep)
    ex_terms = analyse_words(ix.spark, [exclude], ix.analyzer)
    if not ex_terms:
        return base
    excluded = ix.postings.where(F.col("term").isin(ex_terms) & F.col("field").isin(list(TEXT_FIELDS))).select("id")
    return base.join(excluded, "id", "left_anti")


def match_group(ix: SearchIndex, all_of=(), any_of=(), none_of=()) -> DataFrame:
    """All of ``all_of``, at least one of ``any_of`` (when given) and none of ``none_of``.

    Stop words drop out of every list first; a list left empty imposes nothing.
    """
    spark = ix.spark
    t_all = analyse_words(spark, all_of, ix.analyzer)
    t_any = analyse_words(spark, any_of, ix.analyzer)
    t_none = analyse_words(spark, none_of, ix.analyzer)
    excluded = (ix.postings.where(F.col("term").isin(t_none) & F.col("field").isin(list(TEXT_FIELDS)))
                .select("id") if t_none else None)
    if not t_all and not t_any:
        base = match_all(ix)
        return base if excluded is None else base.join(excluded, "id", "left_anti")
    terms = list(dict.fromkeys(t_all + t_any))
    ts = term_scores(ix, terms)
    in_all = F.col("term").isin(t_all) if t_all else F.lit(False)
    in_any = F.col("term").isin(t_any) if t_any else F.lit(False)
    agg = ts.groupBy("id").agg(
        F.sum("score").alias("score"),
        F.count_if(in_all).alias("n_all"),
        F.count_if(in_any).alias("n_any"),
    )
    cond = F.col("n_all") == len(t_all)
    if t_any:
        cond = cond & (F.col("n_any") > 0)
    out = agg.where(cond).select("id", "score")
    return out if excluded is None else out.join(excluded, "id", "left_anti")


def match_in_field(ix: SearchIndex, field: str, words, op: str = "AND", boosts=None) -> DataFrame:
    """Match words in one text field only; ``op`` is AND or OR; boosted BM25 scores add."""
    if field not in TEXT_FIELDS:
        raise ValueError(f"not a text field: {field}")
    op = op.upper()
    if op not in ("AND", "OR"):
        raise ValueError(f"unknown operator: {op}")
    boosts = FIELD_BOOSTS if boosts is None else boosts
    terms = analyse_words(ix.spark, words, ix.analyzer)
    if not terms:
        return empty_matches(ix.spark)
    s = score_bm25(ix, terms, fields=(field,))
    agg = s.groupBy("id").agg((F.sum("score") * float(boosts[field])).alias("score"), F.count("*").alias("n"))
    if op == "AND":
        agg = agg.where(F.col("n") == len(terms))
    return agg.select("id", "score")


# ---------------------------------------------------------------------------------------------
# Positional matchers


def query_terms(spark: SparkSession, text: str, analyzer: str = "swedish") -> list[tuple[str, int]]:
    """Non-stop terms of ``text`` with their query positions (stop words counted)."""
    return [(stem, pos) for _, stem, pos in sorted(analyse_text(spark, text, analyzer), key=lambda r: r[2])
            if stem is not None]


def _positional_groups(ix: SearchIndex, qterms: list[tuple[str, int]], fields) -> DataFrame:
    """One row per (id, field) holding every query term: arrays of positions per term index."""
    spark = ix.spark
    first = qterms[0][1]
    qt = spark.createDataFrame([(i, t, q - first) for i, (t, q) in enumerate(qterms)],
                               "qi int, term string, qoff int")
    terms = sorted({t for t, _ in qterms})
    p = ix.postings.where(F.col("term").isin(terms) & F.col("field").isin(list(fields)))
    j = p.join(F.broadcast(qt), "term")
    s = ix.stats.where(F.col("term").isin(terms))
    j = j.join(F.broadcast(s), ["field", "term"])
    idf = F.log(1.0 + (F.col("n_docs") - F.col("df") + 0.5) / (F.col("df") + 0.5))
    g = j.groupBy("id", "field").agg(
        F.count("*").alias("n"),
        F.sort_array(F.collect_list(F.struct("qi", "qoff", "positions"))).alias("lists"),
        F.first("dl").alias("dl"), F.first("avg_dl").alias("avg_dl"),
        F.sum(idf).alias("idf"),
    )
    return g.where(F.col("n") == len(qterms))


def _best_field_score(g: DataFrame, tf: Column, boosts=None) -> DataFrame:
    boosts = FIELD_BOOSTS if boosts is None else boosts
    k = F.col("idf") * tf * (K1 + 1.0) / (tf + K1 * (1.0 - B + B * F.col("dl") / F.col("avg_dl")))
    scored = g.select("id", (k * _boost_col(F.col("field"), boosts)).alias("score"))
    return scored.where(F.col("score") > 0).groupBy("id").agg(F.max("score").alias("score"))


def match_phrase(ix: SearchIndex, text: str, fields=TEXT_FIELDS) -> DataFrame:
    """Terms at their query positions relative to each other, within one field.

    A phrase occurrence starts at ``p`` when every term ``i`` is at ``p + offset_i``: shift
    each term's position array by its offset and intersect the arrays, all in the JVM.
    """
    qterms = query_terms(ix.spark, text, ix.analyzer)
    if not qterms:
        return empty_matches(ix.spark)
    g = _positional_groups(ix, qterms, fields)
    shifted = F.transform(F.col("lists"), lambda e: F.transform(e["positions"], lambda x: x - e["qoff"]))
    starts = F.aggregate(F.slice(shifted, 2, len(qterms)), F.get(shifted, 0),
                         lambda acc, a: F.array_intersect(acc, a)) if len(qterms) > 1 else F.get(shifted, 0)
    g = g.withColumn("tf", F.size(starts).cast("double")).where(F.col("tf") > 0)
    return _best_field_score(g, F.col("tf"))


FAR = 1 << 59


def closest_spreads(lists) -> np.ndarray:
    """For each position of the first term, the smallest spread of a choice of all terms there.

    ``lists`` holds, per query term, ``(query offset, positions)``. A choice picks distinct
    positions ``x_i`` (one per term) and its spread is ``max(x_i - q_i) - min(x_i - q_i)``; it is
    ``FAR`` or more where there is no choice. Each list is merged once with the first one: only a
    term's nearest places before and after can be best, and of the terms taken from before, all
    that are nearer than the farthest one are free. So the time doesn't depend on the spread.
    """
    shifted = [np.sort(np.asarray(pos, dtype=np.int64)) - q for q, pos in lists]
    if len({int(s[0]) + q for s, (q, _) in zip(shifted, lists) if len(s)}) < len(lists):
        if len(lists) == 2 and len(shifted[0]) and len(shifted[1]):
            return _spreads_of_a_pair(shifted[0] + lists[0][0], lists[1][0] - lists[0][0])
        return np.array([_spread_with_repeats(lists, int(s) + lists[0][0]) for s in shifted[0]], dtype=np.int64)
    first = shifted[0]
    before = np.zeros((len(lists), len(first)), dtype=np.int64)
    after = np.zeros_like(before)
    for i, own in enumerate(shifted[1:], 1):
        padded = np.concatenate([[-2 * FAR], own, [2 * FAR]])
        before[i] = first - padded[np.searchsorted(own, first, "right")]
        after[i] = padded[np.searchsorted(own, first, "left") + 1] - first
    order = np.argsort(before, axis=0, kind="stable")
    before, after = np.take_along_axis(before, order, 0), np.take_along_axis(after, order, 0)
    rest = np.maximum.accumulate(after[::-1], axis=0)[::-1]  # the farthest of the terms taken from after
    return np.minimum(before[-1], (before[:-1] + rest[1:]).min(0)) if len(lists) > 1 else before[0]


def _spreads_of_a_pair(places: np.ndarray, distance: int) -> np.ndarray:
    """For each place of a term, how far the nearest other place is from standing ``distance`` after it."""
    wanted, padded = places + distance, np.concatenate([[-2 * FAR] * 2, places, [2 * FAR] * 2])
    before = np.searchsorted(places, wanted, "right") + 1
    after = np.searchsorted(places, wanted, "left") + 2
    before -= padded[before] == places
    after += padded[after] == places
    return np.minimum(wanted - padded[before], padded[after] - wanted)


def _spread_with_repeats(lists, x0: int) -> int:
    """The smallest spread with the first term at ``x0`` when terms repeat, so that places may be taken.

    As many places on either side as there are terms are enough. For each possible lower end,
    terms take their first free places from it on, in query order.
    """
    n, s0, best = len(lists), x0 - lists[0][0], FAR
    near = []
    for q, pos in lists[1:]:
        pos = np.sort(np.asarray(pos, dtype=np.int64))
        at = int(np.searchsorted(pos - q, s0))
        near.append((q, [int(x) for x in pos[max(0, at - n):at + n] if x != x0]))
    for low in {s0, *(x - q for q, pos in near for x in pos if x - q < s0)}:
        used, high = set(), s0
        for q, pos in sorted(near, key=lambda e: e[0]):
            x = next((x for x in pos if x - q >= low and x not in used), None)
            if x is None:
                high = low + FAR
                break
            used.add(x)
            high = max(high, x - q)
        best = min(best, high - low)
    return best


def _proximity_weight(lists, slop: int) -> float:
    """Sum of ``1 / (1 + spread)`` over the positions of the first term whose spread is within ``slop``."""
    spreads = closest_spreads(lists)
    return float((1.0 / (1.0 + spreads[spreads <= slop])).sum())


def _proximity_udf(slop: int):
    @F.pandas_udf(T.DoubleType())
    def weight(lists: pd.Series) -> pd.Series:
        return lists.map(lambda ls: _proximity_weight([(e["qoff"], e["positions"]) for e in ls], slop))

    return weight


def match_proximity(ix: SearchIndex, text: str, slop: int, fields=TEXT_FIELDS) -> DataFrame:
    """Terms within ``slop`` of their query arrangement, in one field.

    Only (document, field) pairs holding every term reach the Arrow-batched position check.
    """
    if slop is None or slop < 0:
        raise ValueError("slop must be >= 0")
    qterms = query_terms(ix.spark, text, ix.analyzer)
    if not qterms:
        return empty_matches(ix.spark)
    g = _positional_groups(ix, qterms, fields)
    g = g.withColumn("tf", _proximity_udf(int(slop))(F.col("lists"))).where(F.col("tf") > 0)
    return _best_field_score(g, F.col("tf"))


# ---------------------------------------------------------------------------------------------
# Term-pattern matchers: constant score, the best boost among matching fields


def _by_terms(ix: SearchIndex, term_filter: Column, scan_filter: Column | None = None, boosts=None,
              fields=TEXT_FIELDS) -> DataFrame:
    boosts = FIELD_BOOSTS if boosts is None else boosts
    p = ix.postings.where(F.col("field").isin(list(fields)))
    if scan_filter is not None:
        p = p.where(scan_filter)
    p = p.where(term_filter)
    return p.groupBy("id").agg(F.max(_boost_col(F.col("field"), boosts)).alias("score"))


def match_prefix(ix: SearchIndex, prefix: str) -> DataFrame:
    """Documents with an indexed term starting with ``prefix`` (lower-cased, not stemmed)."""
    if not prefix:
        raise ValueError("empty prefix")
    return _by_terms(ix, F.col("term").startswith(prefix.lower()))


def wildcard_to_like(pattern: str) -> str:
    out = []
    for ch in pattern:
        if ch == "?":
            out.append("_")
        elif ch == "*":
            out.append("%")
        elif ch in "%_\\":
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)


def match_wildcard(ix: SearchIndex, pattern: str, fields=TEXT_FIELDS) -> DataFrame:
    """``?`` is one character and ``*`` any run; matched against whole terms."""
    if not pattern:
        raise ValueError("empty pattern")
    pat = pattern.lower()
    literal_head = re.split(r"[?*]", pat, maxsplit=1)[0]
    scan = F.col("term").startswith(literal_head) if literal_head else None
    return _by_terms(ix, F.col("term").like(wildcard_to_like(pat)), scan, fields=fields)


def _check_regex(spark: SparkSession, pattern: str) -> None:
    try:
        spark.sparkContext._jvm.java.util.regex.Pattern.compile(pattern)
    except Exception as exc:
        raise ValueError(f"invalid regular expression {pattern!r}") from exc


def match_regex(ix: SearchIndex, pattern: str) -> DataFrame:
    """Documents with a whole term matching a regular expression (anchored, case-sensitive).

    The pattern is tested on the per-field vocabulary, then the matching (field, term) pairs
    select postings with a semi join, whose strategy the planner picks by measured size.
    """
    _check_regex(ix.spark, pattern)
    vocab = ix.stats.where(F.col("term").rlike(f"^(?:{pattern})$")).select("field", "term")
    p = ix.postings.where(F.col("field").isin(list(TEXT_FIELDS))).join(vocab, ["field", "term"], "left_semi")
    return p.groupBy("id").agg(F.max(_boost_col(F.col("field"), FIELD_BOOSTS)).alias("score"))


def match_fuzzy(ix: SearchIndex, word: str, max_edits: int = 2, fields=TEXT_FIELDS) -> DataFrame:
    """Documents with a term within ``max_edits`` Levenshtein edits (code points) of ``word``."""
    if max_edits not in (0, 1, 2):
        raise ValueError("max_edits must be 0, 1 or 2")
    w = word.lower()
    near = (F.abs(F.length("term") - F.lit(len(w))) <= max_edits) & \
        (F.levenshtein(F.col("term"), F.lit(w), max_edits) >= 0)
    vocab = ix.stats.where(near).select("field", "term")
    p = ix.postings.where(F.col("field").isin(list(fields))).join(vocab, ["field", "term"], "left_semi")
    return p.groupBy("id").agg(F.max(_boost_col(F.col("field"), FIELD_BOOSTS)).alias("score"))


# ---------------------------------------------------------------------------------------------
# Field-value matchers over search documents


def match_exact(ix: SearchIndex, field: str, value) -> DataFrame:
    """Equality on ``year`` (integer) or a keyword field (exact, case-sensitive)."""
    if field == "year":
        cond = F.col("year") == F.lit(int(value))
    elif field in KEYWORD_FIELDS or field == "id":
        cond = F.col(field) == F.lit(str(value))
    else:
        raise ValueError(f"not an exact-match field: {field}")
    return ix.docs.where(cond).select("id", F.lit(1.0).alias("score"))


def match_range(ix: SearchIndex, lo=None, hi=None, include_lo: bool = True, include_hi: bool = True,
                field: str = "year") -> DataFrame:
    """Range on an integer field; a None bound is open."""
    c = F.col(field)
    cond = c.isNotNull()
    if lo is not None:
        cond = cond & ((c >= int(lo)) if include_lo else (c > int(lo)))
    if hi is not None:
        cond = cond & ((c <= int(hi)) if include_hi else (c < int(hi)))
    return ix.docs.where(cond).select("id", F.lit(1.0).alias("score"))


def match_exists(ix: SearchIndex, field: str) -> DataFrame:
    """Documents where ``field`` is not null; an empty string counts as a value."""
    if field not in ix.docs.columns:
        raise ValueError(f"unknown field: {field}")
    return ix.docs.where(F.col(field).isNotNull()).select("id", F.lit(1.0).alias("score"))
