"""Column-level text helpers: page-text cleaning, sort keys, citations, escaping, URL params.

All of these are built-in Spark expressions, so they stay inside whole-stage code generation
and never cross into a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Displayed series label per stored type code; other types are shown unchanged.
TYPE_LABELS = {"sou": "SOU", "ds": "Ds"}

# External site that serves a report by type, year and number.
DEFAULT_LINK_BASE = "https://lagtext.example.org/"


def flatten_newlines_col(text: Column) -> Column:
    """Each CR and each LF becomes one space; the length never changes.

    Whole strings are searched for each of the two, as ``translate`` looks up every single character.
    """
    return F.replace(F.replace(text, F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" "))


def dehyphenate_col(text: Column, keep_before: str = "och") -> Column:
    """Delete every hyphen followed by one space, unless ``keep_before`` follows the space.

    Java's regex engine scans left to right without overlap, which is the rule we want; the
    negative lookahead keeps constructs such as ``barn- och unga``.
    """
    return F.regexp_replace(text, f"- (?!{keep_before})", "")


def clean_page_text(text: Column) -> Column:
    """Page text as stored: line breaks flattened, words split over lines rejoined."""
    return dehyphenate_col(flatten_newlines_col(text))


def year_number_key_col(year: Column, number: Column) -> Column:
    """``year:`` plus every decimal digit of ``number``, left-padded with 0 to at least 3.

    ``\\P{Nd}`` removes everything but Unicode decimal digits; padding to the greater of 3
    and the digit count keeps long numbers whole (``lpad`` alone would truncate them).
    """
    digits = F.regexp_replace(F.coalesce(number, F.lit("")), r"\P{Nd}", "")
    padded = F.lpad(digits, F.greatest(F.lit(3), F.length(digits)), "0")
    return F.concat(year.cast("string"), F.lit(":"), padded)


def leading_number_col(number: Column) -> Column:
    """The integer that a number text starts with (``12 del 2`` gives 12); null without one or beyond an int."""
    return F.regexp_extract(number, "^[0-9]+", 0).try_cast("int")


def id_year_number_col(doc_id: Column, year: Column, number: Column) -> Column:
    """The searchable composite identifier ``"<id> <year>:<number>"``."""
    return F.concat(doc_id, F.lit(" "), year.cast("string"), F.lit(":"), number)


def type_label_col(doc_type: Column, labels: dict[str, str] | None = None) -> Column:
    labels = TYPE_LABELS if labels is None else labels
    expr = None
    for code, label in labels.items():
        expr = (F.when(doc_type == code, F.lit(label)) if expr is None
                else expr.when(doc_type == code, F.lit(label)))
    return doc_type if expr is None else expr.otherwise(doc_type)


def citation_col(doc_type: Column, year: Column, number: Column,
                 labels: dict[str, str] | None = None) -> Column:
    """Display citation such as ``SOU 2007:100``."""
    return F.concat(type_label_col(doc_type, labels), F.lit(" "), year.cast("string"),
                    F.lit(":"), number)


def citation_link_col(doc_type: Column, year: Column, number: Column,
                      base: str = DEFAULT_LINK_BASE) -> Column:
    """External link built from the raw type, year and number."""
    return F.concat(F.lit(base), doc_type, F.lit("/"), year.cast("string"), F.lit(":"), number)


def is_appendix_col(related_id: Column) -> Column:
    return F.coalesce(related_id != "", F.lit(False))


def html_escape_col(text: Column, quote: bool = True) -> Column:
    """Escape ``&``, ``<``, ``>`` (and ``"`` when ``quote``) for safe display."""
    out = F.replace(text, F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    out = F.replace(out, F.lit(">"), F.lit("&gt;"))
    if quote:
        out = F.replace(out, F.lit('"'), F.lit("&quot;"))
    return out


def sanitize_col(text: Column, allowed_tags: tuple[str, ...] = ("em",)) -> Column:
    """Escape all markup except the exact allowed tags, which are restored after escaping."""
    out = html_escape_col(text, quote=False)
    for tag in allowed_tags:
        out = F.replace(out, F.lit(f"&lt;{tag}&gt;"), F.lit(f"<{tag}>"))
        out = F.replace(out, F.lit(f"&lt;/{tag}&gt;"), F.lit(f"</{tag}>"))
    return out


def url_query_param_col(url: Column, name: str = "urn") -> Column:
    """First value of query parameter ``name``, percent-decoded (``+`` is a space).

    Null when the query has no such parameter or its value is empty. The query is the part
    after the first ``?`` and before ``#``; parameters are split on ``&``.
    """
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    pairs = F.split(query, "&", -1)
    prefix = f"{name}="
    first = F.get(F.filter(pairs, lambda p: p.startswith(prefix)), 0)
    raw = F.substring(first, len(prefix) + 1, 1 << 30)
    decoded = F.try_url_decode(raw)
    return F.when(raw == "", F.lit(None)).otherwise(decoded)


def strip_extension_upper(name: Column) -> Column:
    """Member name with its last extension removed, upper-cased (``x1.json`` to ``X1``)."""
    return F.upper(F.regexp_replace(name, r"\.[^.]*$", ""))
