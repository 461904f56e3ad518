"""Ordering, paging, hit projection, citations and highlighted excerpts.

Full rankings are numbered without a single-partition window: rows are range-sorted, the
sorted result is checkpointed to the session's shared checkpoint folder, each partition's row
count is taken (one row per partition) and the running offsets are broadcast back. A page of
results is a distributed top-k (``TakeOrderedAndProject``) instead of a full sort.
"""

from __future__ import annotations

import html as _html

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sokvik.functions import analysis as A
from sokvik.functions import text as X
from sokvik.session import ensure_checkpoint_dir

ORDERS = ("asc", "desc")
PER_PAGE = 12
FRAGMENT_SIZE = 150
FRAGMENTS_PER_DOC = 4

# Deep pages fall back from a per-task top-k buffer to a full distributed ranking.
MAX_TOPK_ROWS = 100_000


def check_order(order: str | None) -> str:
    order = "desc" if order is None else order
    if order not in ORDERS:
        raise ValueError(f"unknown order: {order!r}")
    return order


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank", rank_type: str = "int") -> DataFrame:
    """Number all rows of ``df`` from 1 in ``order`` (a total order), fully distributed."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    cols = df.columns
    ordered = (df.orderBy(*order)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_mono", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    counts = ordered.groupBy("_part").agg(F.count("*").alias("_n"), F.min("_mono").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    rank = (F.col("_offset") + F.col("_mono") - F.col("_first") + 1).cast(rank_type)
    return ordered.join(F.broadcast(offsets), "_part").select(rank.alias(rank_col), *cols)


def relevance_order(order: str) -> list[Column]:
    s = F.round(F.col("score"), 6)
    return [s.asc() if order == "asc" else s.desc(), F.col("id").asc()]


def key_order(key: str, order: str) -> list[Column]:
    c = F.col(key)
    return [c.asc() if order == "asc" else c.desc(), F.col("id").asc()]


def sort_by_relevance(hits: DataFrame, order: str = "desc") -> DataFrame:
    """``rank, id, score`` by score (6 decimals), ties by id ascending."""
    order = check_order(order)
    return global_rank(hits.select("id", "score"), relevance_order(order))


def sort_by_year_number(search_docs: DataFrame, order: str = "desc") -> DataFrame:
    """``rank, id, year_number_sort`` by the year-and-number key as a string."""
    order = check_order(order)
    return global_rank(search_docs.select("id", "year_number_sort"), key_order("year_number_sort", order))


def sort_by_title(search_docs: DataFrame, order: str = "desc") -> DataFrame:
    """``rank, id, title`` by raw title in code-point order (Spark's binary string order)."""
    order = check_order(order)
    return global_rank(search_docs.select("id", F.col("title_sort").alias("title")), key_order("title", order))


def effective_page(n: int, page, per_page: int = PER_PAGE) -> tuple[int, int]:
    """``(page, pages)``: a page past the end becomes the last page when there are hits."""
    if page is None or int(page) < 1:
        raise ValueError(f"bad page: {page!r}")
    page = int(page)
    pages = -(-n // per_page)
    if pages > 0 and page > pages:
        page = pages
    return page, pages


def paginate(ranked: DataFrame, page: int = 1, per_page: int = PER_PAGE) -> DataFrame:
    """``rank, id, page`` of one page of a ranked list."""
    if page is None or int(page) < 1:
        raise ValueError(f"bad page: {page!r}")
    n = ranked.count()
    page, _ = effective_page(n, page, per_page)
    lo, hi = (page - 1) * per_page, page * per_page
    return ranked.where((F.col("rank") > lo) & (F.col("rank") <= hi)).select(
        "rank", "id", F.lit(page).cast("int").alias("page"))


def top_page(df: DataFrame, order: list[Column], page: int, per_page: int = PER_PAGE) -> DataFrame:
    """One page of ``df`` in ``order`` with ``rank``; a top-k unless the page is very deep."""
    offset = (page - 1) * per_page
    if offset + per_page <= MAX_TOPK_ROWS:
        rows = df.orderBy(*order).offset(offset).limit(per_page)
        return rows.withColumn("rank", (F.row_number().over(Window.orderBy(*order)) + offset).cast("int"))
    ranked = global_rank(df, order)
    return ranked.where((F.col("rank") > offset) & (F.col("rank") <= offset + per_page))


def project_hits(hits: DataFrame, search_docs: DataFrame) -> DataFrame:
    """Hit metadata without the body; ``is_appendix`` marks a non-empty ``related_id``."""
    meta = search_docs.select("id", "year", "number", "type", "title", "url", "urn", "related_id")
    return hits.join(meta, "id").select(
        "id", "year", "number", "type", "title", "url", "urn", "related_id", "score",
        X.is_appendix_col(F.col("related_id")).alias("is_appendix"))


def link_parent_documents(docs: DataFrame) -> DataFrame:
    """Each appendix with its main document, matched on upper-cased ids."""
    children = docs.where(F.col("related_id").isNotNull() & (F.col("related_id") != "")).select(
        "id", "related_id", F.upper("related_id").alias("_key"))
    parents = docs.select(F.upper("id").alias("_key"), F.col("id").alias("parent_id"),
                          F.col("title").alias("parent_title"))
    return children.join(parents, "_key", "left").select("id", "related_id", "parent_id", "parent_title")


def citation_labels(docs: DataFrame, labels=None, base: str = X.DEFAULT_LINK_BASE) -> DataFrame:
    """``id, type_label, citation, link`` per document."""
    t, y, n = F.col("type"), F.col("year"), F.col("number")
    return docs.select("id", X.type_label_col(t, labels).alias("type_label"),
                       X.citation_col(t, y, n, labels).alias("citation"),
                       X.citation_link_col(t, y, n, base).alias("link"))


def sanitize_fragments(df: DataFrame, col: str, out: str = "clean", tags=("em",)) -> DataFrame:
    return df.withColumn(out, X.sanitize_col(F.col(col), tuple(tags)))


# ---------------------------------------------------------------------------------------------
# Highlighting


def _escape(s: str) -> str:
    return _html.escape(s, quote=True).replace("&#x27;", "'")


def fragments_of(text: str, seps, toks, marks, size: int, n: int) -> list[str]:
    """Fragments of ``text`` from Spark's own tokens and separators.

    ``seps[i]`` precedes ``toks[i]``, so token offsets are running sums of lengths. Tokens are
    grouped by ``start // size``; the ``n`` groups with most marked tokens (earlier on ties)
    are returned in text order, escaped, with marked tokens wrapped in ``<em>``.
    """
    if toks is None or len(toks) == 0 or marks is None or not any(marks):
        return []
    sep_len = np.fromiter((len(s) for s in seps[:len(toks)]), dtype=np.int64, count=len(toks))
    tok_len = np.fromiter((len(t) for t in toks), dtype=np.int64, count=len(toks))
    ends = np.cumsum(sep_len + tok_len)
    starts = ends - tok_len
    marks = np.asarray(marks, dtype=bool)
    groups = starts // size
    ids, first = np.unique(groups, return_index=True)
    counts = np.add.reduceat(marks.astype(np.int64), first)
    lasts = np.append(first[1:], len(toks)) - 1
    cand = [(-int(c), int(g), int(f), int(la)) for c, g, f, la in zip(counts, ids, first, lasts) if c > 0]
    chosen = sorted(sorted(cand)[:n], key=lambda c: c[1])
    out = []
    for _, _, f, la in chosen:
        pieces = []
        pos = int(starts[f])
        for i in range(f, la + 1):
            if marks[i]:
                s, e = int(starts[i]), int(ends[i])
                pieces.append(_escape(text[pos:s]))
                pieces.append("<em>" + _escape(text[s:e]) + "</em>")
                pos = e
        pieces.append(_escape(text[pos:int(ends[la])]))
        out.append("".join(pieces))
    return out


def _fragments_udf(size: int, n: int):
    @F.pandas_udf(T.ArrayType(T.StringType()))
    def frag(text: pd.Series, seps: pd.Series, toks: pd.Series, marks: pd.Series) -> pd.Series:
        return pd.Series([fragments_of(t, s, k, m, size, n) if t is not None else []
                          for t, s, k, m in zip(text, seps, toks, marks)])

    return frag


def highlight_column(text: Column, terms: list[str], size: int = FRAGMENT_SIZE, n: int = FRAGMENTS_PER_DOC,
                     analyzer: str = "swedish") -> Column:
    """Array of highlighted fragments of ``text`` for analysed query ``terms``.

    Tokens and stems come from the JVM analyser; only the per-document assembly of
    fragments runs in an Arrow-batched Python function.
    """
    toks = A.tokens_of(text)
    marks = (F.transform(toks, lambda t: F.lit(False)) if not terms
             else F.transform(toks, lambda t: _is_match(t, terms, analyzer)))
    return _fragments_udf(size, n)(F.coalesce(text, F.lit("")), A.separators_of(text), toks, marks)


def _is_match(token: Column, terms: list[str], analyzer: str = "swedish") -> Column:
    """Whether a token's stem is a query term; a stem is a prefix of its token, so the cheap
    prefix test runs first and the stemmer only for tokens that pass it."""
    low = F.lower(token)
    prefix = None
    for t in terms:
        prefix = low.startswith(t) if prefix is None else prefix | low.startswith(t)
    return prefix & A.term_of(low, analyzer).isin(terms)


def has_term_col(text: Column, terms: list[str], analyzer: str = "swedish") -> Column:
    if not terms:
        return F.lit(False)
    return F.exists(A.tokens_of(text), lambda t: _is_match(t, terms, analyzer))


def highlight_fragments(docs: DataFrame, terms: list[str], size: int = FRAGMENT_SIZE,
                        n: int = FRAGMENTS_PER_DOC, field: str = "full_text", analyzer: str = "swedish") -> DataFrame:
    """``id, fragment_no, fragment`` for documents whose ``field`` holds a query term."""
    d = docs.select("id", F.col(field).alias("_text")).where(has_term_col(F.col("_text"), terms, analyzer))
    frags = d.select("id", highlight_column(F.col("_text"), terms, size, n, analyzer).alias("frags"))
    return frags.select("id", F.posexplode("frags").alias("fragment_no", "fragment")).select(
        "id", (F.col("fragment_no") + 1).cast("int").alias("fragment_no"), "fragment")


def title_html_col(title: Column, terms: list[str], size: int = FRAGMENT_SIZE, analyzer: str = "swedish") -> Column:
    """The first highlighted fragment of a title holding a query term, else the escaped title."""
    first = F.get(highlight_column(title, terms, size, FRAGMENTS_PER_DOC, analyzer), 0)
    return (F.when(title.isNull(), F.lit(None)).when(has_term_col(title, terms, analyzer), first)
            .otherwise(X.html_escape_col(title)))


def highlight_title(docs: DataFrame, terms: list[str], size: int = FRAGMENT_SIZE,
                    analyzer: str = "swedish") -> DataFrame:
    """``id, title_html, marked``: the first highlighted title fragment, else the escaped title."""
    marked = has_term_col(F.col("title"), terms, analyzer)
    return docs.select("id", title_html_col(F.col("title"), terms, size, analyzer).alias("title_html"),
                       F.coalesce(marked, F.lit(False)).alias("marked"))
