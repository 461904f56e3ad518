"""The search box notation, turned into clause atoms that Spark joins evaluate.

Supported notation: words (AND between them), ``OR`` and ``|`` between items, ``NOT`` and a
leading ``-`` for negation, ``"quoted phrases"`` with an optional ``~N`` proximity, ``*`` and
``?`` wildcards, ``word~`` / ``word~N`` fuzzy words, ``field:word``, ``field:(...)`` and
``field:"..."`` for one text field, ``year:N`` and ``year:[A TO B]``, and parentheses. A query
is read as an AND of clauses; each clause is an OR of atoms (``veterinär (katt OR havsörn)``
is two clauses), and a parenthesised group inside an OR contributes its atoms to that OR.
Unbalanced quotes and parentheses are closed at the end of the query.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

TEXT_FIELD_NAMES = {"id_year_number", "title", "full_text"}

ATOM_TYPE = T.StructType([
    T.StructField("clause", T.IntegerType()),
    T.StructField("neg", T.BooleanType()),
    T.StructField("atom", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("slop", T.IntegerType()),
    T.StructField("lo", T.IntegerType()),
    T.StructField("hi", T.IntegerType()),
])

_TOKEN = re.compile(
    r'\s*(?:(?P<lp>\()|(?P<rp>\))|(?P<bar>\|)|"(?P<phrase>[^"]*)(?:"|$)(?:~(?P<pslop>\d+))?'
    r'|(?P<range>\[[^\]]*(?:\]|$))|(?P<word>[^\s()"|\[]+))'
)


def _lex(q: str) -> list[tuple[str, str, str | None]]:
    out = []
    pos = 0
    while pos < len(q):
        m = _TOKEN.match(q, pos)
        if not m or m.end() == pos:
            pos += 1
            continue
        pos = m.end()
        if m.group("lp"):
            out.append(("(", "(", None))
        elif m.group("rp"):
            out.append((")", ")", None))
        elif m.group("bar"):
            out.append(("OR", "|", None))
        elif m.group("phrase") is not None:
            out.append(("PHRASE", m.group("phrase"), m.group("pslop")))
        elif m.group("range"):
            out.append(("RANGE", m.group("range"), None))
        else:
            w = m.group("word")
            if w == "OR":
                out.append(("OR", w, None))
            elif w == "NOT":
                out.append(("NOT", w, None))
            elif w in ("AND", "&&"):
                continue
            else:
                out.append(("WORD", w, None))
    return out


#: The largest number that a column of distances holds.
MAX_SLOP = (1 << 31) - 1


def _year(text: str) -> int:
    """A typed year as a 32-bit integer; one beyond that range is as far off as its limit."""
    return max(-(1 << 31), min((1 << 31) - 1, int(text[:30])))


def _word_atom(w: str, field: str | None) -> dict | None:
    if field == "year":
        return {"kind": "year", "lo": _year(w), "hi": _year(w)} if re.fullmatch(r"[+-]?\d+", w) else None
    m = re.fullmatch(r"(.+?)~(\d*)", w)
    if m and not any(c in m.group(1) for c in "*?"):
        n = int(m.group(2)[:9]) if m.group(2) else 2
        return {"kind": "fuzzy", "text": m.group(1), "slop": min(n, 2), "field": field}
    if w.endswith("*") and "?" not in w and "*" not in w[:-1]:
        return {"kind": "prefix", "text": w[:-1], "field": field} if len(w) > 1 else None
    if "*" in w or "?" in w:
        return {"kind": "wildcard", "text": w, "field": field}
    return {"kind": "words", "text": w, "field": field}


def _range_atom(text: str) -> dict | None:
    m = re.fullmatch(r"\[\s*(\S+)\s+TO\s+(\S+?)\s*\]?", text)
    if not m:
        return None
    lo, hi = m.group(1), m.group(2)
    lo = None if lo == "*" else lo
    hi = None if hi == "*" else hi
    try:
        return {"kind": "year", "lo": None if lo is None else _year(lo), "hi": None if hi is None else _year(hi)}
    except ValueError:
        return None


class _Parser:
    def __init__(self, toks):
        self.toks, self.i = toks, 0

    def peek(self):
        return self.toks[self.i] if self.i < len(self.toks) else None

    def next(self):
        t = self.peek()
        self.i += 1
        return t

    def clauses(self, field=None, stop=")") -> list[tuple[bool, list[dict]]]:
        out: list[tuple[bool, list[dict]]] = []
        while self.peek() is not None and self.peek()[0] != stop:
            neg = False
            if self.peek()[0] == "NOT":
                self.next()
                neg = True
            atoms, sub = self.primary(field)
            if self.peek() is not None and self.peek()[0] == "OR":
                flat = atoms + [a for _, aa in sub for a in aa]
                while self.peek() is not None and self.peek()[0] == "OR":
                    self.next()
                    if self.peek() is not None and self.peek()[0] == "NOT":
                        self.next()
                    more, sub2 = self.primary(field)
                    flat += more + [a for _, aa in sub2 for a in aa]
                if flat:
                    out.append((neg, flat))
            else:
                if atoms:
                    out.append((neg, atoms))
                out.extend((n ^ neg, aa) for n, aa in sub if aa)
        return out

    def primary(self, field):
        """Atoms of one item, or sub-clauses for a parenthesised group."""
        t = self.next()
        if t is None:
            return [], []
        kind, text, extra = t
        if kind == "(":
            sub = self.clauses(field)
            if self.peek() is not None and self.peek()[0] == ")":
                self.next()
            return [], sub
        if kind == ")":
            return [], []
        if kind == "PHRASE":
            return [{"kind": "phrase", "text": text, "slop": min(MAX_SLOP, int(extra[:20])) if extra else 0, "field": field}], []
        if kind == "RANGE":
            a = _range_atom(text) if field == "year" else None
            return ([a] if a else []), []
        neg = False
        if text.startswith("-") and len(text) > 1:
            neg, text = True, text[1:]
        if ":" in text and not text.startswith(":"):
            name, rest = text.split(":", 1)
            lname = name.lower() if name.lower() == "year" else name
            if lname in TEXT_FIELD_NAMES or lname == "year":
                if rest == "":
                    nxt = self.peek()
                    if nxt is not None and nxt[0] == "(":
                        self.next()
                        sub = self.clauses(lname)
                        if self.peek() is not None and self.peek()[0] == ")":
                            self.next()
                        return [], [(n ^ neg, a) for n, a in sub]
                    if nxt is not None and nxt[0] in ("PHRASE", "RANGE"):
                        atoms, _ = self.primary(lname)
                        return ([], [(neg, atoms)]) if neg else (atoms, [])
                    return [], []
                a = _word_atom(rest, lname)
                return ([], [(True, [a])]) if (neg and a) else (([a] if a else []), [])
        a = _word_atom(text, field)
        if a is None:
            return [], []
        return ([], [(True, [a])]) if neg else ([a], [])


def parse_query(q: str | None) -> list[dict]:
    """Flat atom rows ``clause, neg, atom, kind, field, text, slop, lo, hi`` of a query."""
    if q is None:
        return []
    clauses = _Parser(_lex(q)).clauses(stop=None)
    rows = []
    for ci, (neg, atoms) in enumerate(clauses):
        for ai, a in enumerate(atoms):
            rows.append({"clause": ci, "neg": bool(neg), "atom": ai, "kind": a["kind"], "field": a.get("field"),
                         "text": a.get("text"), "slop": a.get("slop"), "lo": a.get("lo"), "hi": a.get("hi")})
    return rows
