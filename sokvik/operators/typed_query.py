"""Searching with a query as typed into the search box.

One regular expression cuts the text into operators and operands. Each operand is matched as by
the functions of ``matching``, and the rest of the query becomes a Spark SQL expression over what
was found, so Spark reads precedence and parentheses. OR binds more tightly than AND here, as
``&`` does than ``|`` in SQL. So the expression is written for misses: 0 for an operand that
matches and -1 for one that doesn't, ``&`` for OR, ``|`` for AND and ``~`` for NOT.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import ParseException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sokvik.functions import analysis as A
from sokvik.operators import matching as M
from sokvik.operators.index import FIELD_BOOSTS, SEARCH_DOC_COLUMNS, TEXT_FIELDS, SearchIndex

TOKEN = re.compile(r"""
    (?P<open>\() | (?P<close>\)) | (?P<or>\||\bOR(?=[\s()|]|$)) | (?P<and>\bAND(?=[\s()|]|$)) | (?P<not>\bNOT(?=[\s()|]|$)|-(?=[^\s-]))
    | "(?P<phrase>[^"]*)"(?:~(?P<slop>\d+))? | (?P<quote>")
    | \[\s*(?P<low>[^\s\]]+)\s+TO\s+(?P<high>[^\s\]]+)\s*\]
    | (?P<field>""" + "|".join(SEARCH_DOC_COLUMNS) + r"""):(?=\S) | (?P<word>[^\s()|"]+)
""", re.X)

#: Numbers are read up to this size; no year, distance or position is larger.
LARGEST = 1 << 31


@dataclass
class Operand:
    """Something to match: a part of the query with the field, groups and NOT that hold for it."""

    kind: str
    text: str
    field: str | None
    groups: tuple[int, ...]
    negated: bool
    beside: tuple  # operands with the same value are joined by the same ANDs or ORs
    bounds: tuple = ()


def _number(text: str) -> int | None:
    """A whole number, or None for other text."""
    return max(-LARGEST, min(LARGEST, int(text[:20]))) if re.fullmatch(r"[+-]?\d+", text) else None


def read_query(query: str) -> tuple[list[str], list[Operand], dict[int, tuple[int, int]]]:
    """The query's signs, its operands, and where each parenthesised group begins and ends.

    In the signs, ``{n}`` stands for operand ``n``. Unclosed quotes and parentheses are errors.
    """
    signs, operands, spans = [], [], {}
    frames = [(0, None, False)]  # the open groups: number, field and whether a NOT holds
    field, negated, last = None, False, {}
    for token in TOKEN.finditer(query):
        kind = token.lastgroup if token.lastgroup != "slop" else "phrase"
        if kind in ("or", "and"):
            signs.append("&" if kind == "or" else "|")
            continue
        if kind == "quote":
            raise ValueError("a quotation mark is not closed")
        if kind == "close":
            group, *_ = frames.pop()
            if not frames:
                raise ValueError("a parenthesis is closed but not opened")
            signs.append(")")
            spans[group] = (spans[group][0], len(signs))
            continue
        if signs and signs[-1][0] in ")0{" and field is None and not negated:
            signs.append("|")
        if kind == "not":
            signs.append("~")
            negated = True
            continue
        if kind == "field":
            field = token["field"]
            continue
        group, outer, inside_not = frames[-1]
        if kind == "open":
            frames.append((len(spans) + 1, field or outer, inside_not or negated))
            spans[len(spans) + 1] = (len(signs), None)
            signs.append("(")
        else:
            either = bool(signs) and signs[-1] == "&"
            run = last.get(group, 0) + (not either)
            last[group] = run
            text = token["phrase"] if kind == "phrase" else token["word"] or ""
            bounds = (token["low"], token["high"]) if kind == "high" else (token["slop"],)
            operands.append(Operand("range" if kind == "high" else kind, text, field or outer,
                                    tuple(g for g, *_ in frames[1:]), inside_not or negated, (group, run), bounds))
            signs.append(f"{{{len(operands) - 1}}}")
        field, negated = None, False
    if len(frames) > 1:
        raise ValueError("a parenthesis is not closed")
    for i, operand in enumerate(operands):  # operands without an OR beside them belong to the group's ANDs
        if sum(o.beside == operand.beside for o in operands) == 1:
            operands[i].beside = operand.beside[:1]
    return signs, operands, spans


def _analysed(ix: SearchIndex, texts: list[str]) -> list[list[str]]:
    """The distinct terms of each text, without stop words."""
    if not texts:
        return []
    frame = ix.spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    tokens = frame.select("i", F.posexplode(A.lower_tokens(F.col("text"))).alias("pos", "token"))
    tokens = tokens.where(~F.col("token").isin(list(A.stop_words(ix.analyzer))))
    out: list[list[str]] = [[] for _ in texts]
    for r in sorted(tokens.select("i", "pos", A.term_of(F.col("token"), ix.analyzer).alias("term")).collect()):
        if r["term"] not in out[r["i"]]:
            out[r["i"]].append(r["term"])
    return out


def _field_matches(ix: SearchIndex, operand: Operand) -> DataFrame:
    """Matches of an operand that is not a word or phrase of the text fields."""
    if operand.kind == "range" or operand.field == "year":
        low, high = [_number(b) for b in operand.bounds] if operand.kind == "range" else [_number(operand.text)] * 2
        open_ends = operand.kind == "range" and "*" in operand.bounds
        if operand.field != "year" or (not open_ends and (low is None or high is None)):
            return M.empty_matches(ix.spark)
        return M.match_range(ix, low, high)
    return M.match_exact(ix, operand.field, operand.text)


def _pattern_matches(ix: SearchIndex, text: str, fields) -> DataFrame | None:
    """Matches of a truncated, wildcard or fuzzy word; None for a plain one."""
    if "*" in text or "?" in text:
        return M.match_wildcard(ix, text, fields) if text.strip("*?") else None
    fuzzy = re.fullmatch(r"(\w+)~(\d*)", text)
    return M.match_fuzzy(ix, fuzzy[1], min(2, _number(fuzzy[2] or "2")), fields) if fuzzy else None


def _without_dropped(signs: str) -> str:
    """Take operands without a term (``x``) out, with the operators that join them."""
    while True:
        shorter = re.sub(r"~x|\(x\)", "x", signs)
        shorter = re.sub(r"x&|&x", "", shorter) if shorter == signs else shorter
        shorter = re.sub(r"x\||\|x", "", shorter) if shorter == signs else shorter
        if shorter == signs:
            return signs
        signs = shorter


def _misses(signs: str) -> Column:
    """The SQL expression of some signs; ``found`` maps operands that match to their scores."""
    return F.expr(re.sub(r"\{(\d+)\}", r"IF(found[\1] IS NULL, -1, 0)", signs))


def typed_matches(ix: SearchIndex, query: str | None) -> tuple[DataFrame, list[str]]:
    """``(id, score)`` of the documents that match a typed query, and the terms to highlight.

    The notation: words, all of which must occur; ``OR`` or ``|``; ``NOT`` or a leading ``-``;
    parentheses; ``"phrases"``, with ``~N`` for words near each other; ``*`` and ``?`` in words;
    ``word~N`` for misspelt ones; ``year:2007``, ``year:[1970 TO 1976]``; and ``field:`` before a
    word, phrase or group. NOT binds first, then OR, then AND.

    A blank query matches all documents. Stop words and bare punctuation drop out, and if nothing
    else is left, nothing matches. An unclosed quotation mark or parenthesis or a missing operand
    raises ``ValueError``. A document's score adds up those of the operands that it matches,
    but for operands in a NOT or in a group that it doesn't match; without any, it is 1.
    """
    if not (query or "").strip():
        return M.match_all(ix), []
    signs, operands, spans = read_query(query)
    empty = ix.spark.range(1).select(F.create_map().cast("map<int,double>").alias("found"))
    try:
        empty.select(_misses("".join(signs)))
    except ParseException as problem:
        raise ValueError(f"an operand is missing in {query!r}") from problem

    keys: dict[tuple, int] = {}
    frames, written, scored, highlighted = [], {}, {}, []
    texts = _analysed(ix, [o.text for o in operands])
    for i, (operand, terms) in enumerate(zip(operands, texts)):
        own_text = operand.field is None or operand.field in TEXT_FIELDS
        fields = (operand.field,) if operand.field in TEXT_FIELDS else TEXT_FIELDS
        own = None if own_text and operand.kind != "range" else _field_matches(ix, operand)
        if own is None and operand.kind == "word":
            own = _pattern_matches(ix, operand.text, fields)
        if own is None and operand.kind == "phrase" and len(terms) > 0:
            slop = _number(operand.bounds[0] or "0")
            own = M.match_proximity(ix, operand.text, slop, fields) if slop else M.match_phrase(ix, operand.text, fields)
        if own is not None:
            parts = [(operand.kind, operand.text, operand.field, operand.bounds)]
            if parts[0] not in keys:
                frames.append(own.select("id", F.lit(len(keys)).alias("operand"), "score"))
        else:
            parts = [("term", term, operand.field) for term in terms]
        for part in parts:
            keys.setdefault(part, len(keys))
        written[i] = "x" if not parts else "(" + "|".join(f"{{{keys[p]}}}" for p in parts) + ")"
        if not operand.negated:
            highlighted += terms if own_text else []
            for part in parts:
                scored.setdefault((operand.beside, keys[part]), (operand.groups, written[i]))

    def write(part: list[str]) -> str:
        return _without_dropped("".join(written[int(s[1:-1])] if s[0] == "{" else s for s in part))

    whole = write(signs)
    if whole == "x":
        return M.empty_matches(ix.spark), []
    for field in {key[2] for key in keys if key[0] == "term"}:
        numbers = {key[1]: n for key, n in keys.items() if key[0] == "term" and key[2] == field}
        scores = M.term_scores(ix, list(numbers)) if field is None else M.score_bm25(ix, list(numbers), (field,)).withColumn(
            "score", F.col("score") * FIELD_BOOSTS[field])
        number = F.create_map(*[F.lit(x) for pair in numbers.items() for x in pair])[F.col("term")]
        frames.append(scores.select("id", number.alias("operand"), "score"))
    entries = F.map_from_entries(F.collect_list(F.struct("operand", "score")))
    found = reduce(DataFrame.unionAll, frames).groupBy("id").agg(entries.alias("found"))
    if not empty.where(_misses(whole) == 0).isEmpty():  # documents without any operand match, too
        found = ix.docs.select("id").join(found, "id", "left")
    total = F.lit(0.0)
    for (_, number), (groups, own) in scored.items():
        holds = reduce(Column.__and__, [_misses(write(signs[slice(*spans[g])])) == 0 for g in groups], _misses(own) == 0)
        total = total + F.when(holds, F.coalesce(F.col("found")[number], F.lit(0.0))).otherwise(0.0)
    score = F.when(total > 0, total).otherwise(1.0)
    return found.where(_misses(whole) == 0).select("id", score.alias("score")), list(dict.fromkeys(highlighted))


def match_query_string(ix: SearchIndex, query: str | None) -> DataFrame:
    """Documents that match a typed query, with their scores (see ``typed_matches``)."""
    return typed_matches(ix, query)[0]
