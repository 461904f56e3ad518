"""Find licence statements in documents with ordered signature rules."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sokvik.llm.common import lower_ascii, table, text_of


class LicenseRule(NamedTuple):
    """A pattern over lower-case words with single spaces.

    It is tried only in texts where words begin with ``gate`` and with ``keyword``, as in all its matches.
    """

    label: str
    gate: str
    keyword: str
    pattern: str
    priority: int
    score: float


#: Phrases that are always reported: label and words.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

#: Licences: label, words that every form of the name has, and the name as a pattern over words.
LICENSES = (
    ("afl-3.0", "academic", r"academic free licen[sc]e(?: (?:version |v ?)?3 0)?"),
    ("agpl-3.0", "affero", r"(?:gnu )?affero general public licen[sc]e(?: (?:version |v ?)?3(?: 0)?)?(?: or (?:any )?later(?: version)?)?"),
    ("apache-1.1", "apache", r"apache(?: software)? licen[sc]e (?:version |v ?)?1 1"),
    ("apache-2.0", "apache", r"apache(?: software)? licen[sc]e(?: (?:version |v ?)?2(?: 0)?)?"),
    ("artistic-2.0", "artistic", r"(?:perl )?artistic licen[sc]e(?: (?:version |v ?)?2(?: 0)?)?"),
    ("bsd-2-clause", "bsd", r"simplified (?:bsd )?licen[sc]e"),  # without "BSD" anywhere, a simplified licence is another one
    ("bsd-2-clause", "freebsd", r"freebsd (?:bsd )?licen[sc]e"),
    ("bsd-2-clause", "2 clause", r"2 clause (?:bsd )?licen[sc]e"),
    ("bsd-2-clause", "two clause", r"two clause (?:bsd )?licen[sc]e"),
    ("bsd-3-clause", "bsd", r"(?:new |modified |revised |3 clause |three clause )?bsd(?: 3 clause)? licen[sc]e"),
    ("bsl-1.0", "boost", r"boost software licen[sc]e(?: (?:version )?1 0)?"),
    ("busl-1.1", "business", r"business source licen[sc]e(?: (?:version )?1 1)?"),
    ("cc-by-4.0", "cc by", r"cc by(?: (?:international|unported))?(?: [1-4] [05])?"),
    ("cc-by-4.0", "creative commons attribution", r"creative commons attribution(?: (?:international|unported))?(?: [1-4] [05])?"),
    ("cc-by-nc", "cc by nc", r"cc by nc(?: [1-4] [05])?"),
    ("cc-by-nc", "creative commons attribution non", r"creative commons attribution non ?commercial(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "cc by nc nd", r"cc by nc nd(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "creative commons attribution non", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "cc by nc sa", r"cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "creative commons attribution non", r"creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?"),
    ("cc-by-nd", "cc by nd", r"cc by nd(?: [1-4] [05])?"),
    ("cc-by-nd", "creative commons attribution no", r"creative commons attribution no ?deriv(?:ative)?s(?: [1-4] [05])?"),
    ("cc-by-sa", "cc by sa", r"cc by sa(?: [1-4] [05])?"),
    ("cc-by-sa", "creative commons attribution share", r"creative commons attribution share ?alike(?: [1-4] [05])?"),
    ("cc0-1.0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cddl-1.0", "distribution", r"common development and distribution licen[sc]e(?: (?:version )?1 [01])?"),
    ("cecill-2.1", "cecill", r"cecill(?: free software)? licen[sc]e(?: agreement)?"),
    ("cpl-1.0", "common", r"common public licen[sc]e(?: (?:version )?1 0)?"),
    ("ecl-2.0", "educational", r"educational community licen[sc]e(?: (?:version )?2 0)?"),
    ("epl-2.0", "eclipse", r"eclipse public licen[sc]e(?: (?:version |v ?)?[12] 0)?"),
    ("eupl-1.2", "european", r"european union public licen[sc]e(?: (?:version |v ?)?1 [12])?"),
    ("gfdl-1.3", "documentation", r"(?:gnu )?free documentation licen[sc]e(?: (?:version )?1 [123])?"),
    ("gpl-2.0", "gnu", r"gnu general public licen[sc]e (?:version |v ?)?2(?: 0)?(?: or (?:any )?later(?: version)?)?"),
    ("gpl-3.0", "gnu", r"gnu general public licen[sc]e (?:version |v ?)?3(?: 0)?(?: or (?:any )?later(?: version)?)?"),
    ("isc", "isc", r"isc licen[sc]e"),
    ("lgpl-2.1", "lesser", r"(?:gnu )?lesser general public licen[sc]e(?: (?:version |v ?)?2 1)?(?: or (?:any )?later(?: version)?)?"),
    ("lgpl-3.0", "lesser", r"(?:gnu )?lesser general public licen[sc]e (?:version |v ?)?3(?: 0)?"),
    ("lppl-1.3c", "latex", r"latex project public licen[sc]e(?: (?:version )?1 3c?)?"),
    ("mit", "mit", r"(?:the )?mit licen[sc]e"),
    ("mit", "expat", r"(?:the )?expat licen[sc]e"),
    ("mpl-1.1", "mozilla", r"mozilla public licen[sc]e (?:version |v ?)?1 1"),
    ("mpl-2.0", "mozilla", r"mozilla public licen[sc]e(?: (?:version |v ?)?2(?: 0)?)?"),
    ("ms-pl", "microsoft", r"microsoft public licen[sc]e"),
    ("ms-rl", "microsoft", r"microsoft reciprocal licen[sc]e"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa open source licen[sc]e"),
    ("odbl-1.0", "database", r"open (?:data commons open )?database licen[sc]e(?: (?:version |v ?)?1 0)?"),
    ("odc-by-1.0", "commons", r"open data commons attribution licen[sc]e"),
    ("ofl-1.1", "font", r"(?:sil )?open font licen[sc]e(?: (?:version )?1 1)?"),
    ("openssl", "openssl", r"openssl licen[sc]e"),
    ("osl-3.0", "open", r"open software licen[sc]e(?: (?:version |v ?)?3 0)?"),
    ("php-3.01", "php", r"php licen[sc]e(?: (?:version )?3(?: 01)?)?"),
    ("postgresql", "postgresql", r"postgresql licen[sc]e"),
    ("psf-2.0", "python", r"python software foundation licen[sc]e(?: (?:version )?2)?"),
    ("ruby", "ruby", r"ruby licen[sc]e"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("upl-1.0", "universal", r"universal permissive licen[sc]e(?: (?:version |v ?)?1 0)?"),
    ("vim", "vim", r"vim licen[sc]e"),
    ("w3c", "w3c", r"w3c(?: software)?(?: notice and)? licen[sc]e"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[sc]e"),
    ("zpl-2.1", "zope", r"zope public licen[sc]e(?: (?:version )?2 1)?"),
)

#: SPDX identifiers as words: label and pattern. They stand behind "SPDX-License-Identifier:", alone or joined by AND, OR and WITH.
SPDX = (
    ("0bsd", r"0bsd"),
    ("afl-3.0", r"afl 3 0"), ("agpl-3.0", r"agpl 3 0(?: only| or later)?"), ("apache-1.1", r"apache 1 1"), ("apache-2.0", r"apache 2 0"),
    ("artistic-2.0", r"artistic 2 0"), ("bsd-2-clause", r"bsd 2 clause"), ("bsd-3-clause", r"bsd 3 clause"), ("bsl-1.0", r"bsl 1 0"),
    ("busl-1.1", r"busl 1 1"), ("cc-by-4.0", r"cc by [1-4] [05]"), ("cc-by-nc", r"cc by nc [1-4] [05]"),
    ("cc-by-nc-nd", r"cc by nc nd [1-4] [05]"), ("cc-by-nc-sa", r"cc by nc sa [1-4] [05]"), ("cc-by-nd", r"cc by nd [1-4] [05]"),
    ("cc-by-sa", r"cc by sa [1-4] [05]"), ("cc0-1.0", r"cc0 1 0"), ("cddl-1.0", r"cddl 1 [01]"), ("cecill-2.1", r"cecill 2 1"),
    ("cpl-1.0", r"cpl 1 0"), ("ecl-2.0", r"ecl 2 0"), ("epl-2.0", r"epl [12] 0"), ("eupl-1.2", r"eupl 1 [12]"),
    ("gfdl-1.3", r"gfdl 1 [123](?: only| or later)?"), ("gpl-2.0", r"gpl 2 0(?: only| or later)?"), ("gpl-3.0", r"gpl 3 0(?: only| or later)?"),
    ("isc", r"isc"), ("lgpl-2.1", r"lgpl 2 1(?: only| or later)?"), ("lgpl-3.0", r"lgpl 3 0(?: only| or later)?"), ("lppl-1.3c", r"lppl 1 3c"),
    ("mit", r"mit"), ("mpl-1.1", r"mpl 1 1"), ("mpl-2.0", r"mpl 2 0"), ("ms-pl", r"ms pl"), ("ms-rl", r"ms rl"), ("ncsa", r"ncsa"),
    ("odbl-1.0", r"odbl 1 0"), ("odc-by-1.0", r"odc by 1 0"), ("ofl-1.1", r"ofl 1 1"), ("openssl", r"openssl"), ("osl-3.0", r"osl 3 0"),
    ("php-3.01", r"php 3 01?"), ("postgresql", r"postgresql"), ("psf-2.0", r"(?:psf|python) 2 0"), ("ruby", r"ruby"), ("unlicense", r"unlicense"),
    ("upl-1.0", r"upl 1 0"), ("vim", r"vim"), ("w3c", r"w3c"), ("wtfpl", r"wtfpl"), ("zlib", r"zlib"), ("zpl-2.1", r"zpl 2 1"),
)

#: How a licence is stated around its name: words before, words after, priority and score.
FORMS = (
    ("(?:is |are )?(?:dual )?licen[sc]ed under (?:the )?(?:terms of (?:the )?)?", "", 4, 1.0),
    ("(?:released|distributed|published|available|provided) under (?:the )?(?:terms of (?:the )?)?", "", 4, 0.95),
    ("(?:see|read) (?:the )?", " for (?:more )?details", 3, 0.8),
    ("", "", 1, 0.6),
)

#: Statements that name no licence.
NOTICES = (
    LicenseRule("copyright", "copyright", "copyright", r"copyright (?:c )?(?:19|20)\d\d(?: (?:19|20)\d\d)?(?: by)?", 2, 0.5),
    LicenseRule("proprietary", "proprietary", "proprietary", r"(?:confidential and proprietary|proprietary and confidential)", 3, 0.9),
    LicenseRule("public-domain", "public domain", "public domain", r"(?:released into|dedicated to|in) the public domain", 3, 0.9),
    LicenseRule("no-redistribution", "permission", "permission", r"(?:do not|may not be) (?:copied|reproduced|distribute[d]?) without (?:prior )?(?:written )?permission", 3, 0.9),
)


def _gate(keyword: str) -> str:
    """The first two words, which many rules share."""
    return " ".join(keyword.split()[:2])


def license_rules() -> tuple[LicenseRule, ...]:
    """Every licence in every form, SPDX identifiers, the notices, and the fixed phrases."""
    stated = [LicenseRule(label, "licen" if " licen[sc]e" in name else _gate(keyword), keyword, before + name + after, priority, score)
              for label, keyword, name in LICENSES for before, after, priority, score in FORMS]
    # The whole expression is matched for each of its licences, so that none suppresses another.
    operand = f"(?:{'|'.join(name for _, name in SPDX)}|[a-z]+ exception(?: [0-9]+)*|linux syscall note)"
    identified = [LicenseRule(label, "spdx", "spdx", f"spdx license identifier (?:{operand} (?:and|or|with) )*{name}(?: (?:and|or|with) {operand})*", 5, 1.0)
                  for label, name in SPDX]
    phrases = [LicenseRule(label, _gate(words), words, words, 0, 0.5) for label, words in PHRASES.items()]
    return (*stated, *identified, *NOTICES, *phrases)


def licence_words(text: Column) -> Column:
    """A text's words, lower-cased in A-Z, each with one space on both sides shared with its neighbour."""
    return F.regexp_replace(F.concat(F.lit(" "), lower_ascii(text), F.lit(" ")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def places_of(words: Column, rule: Column) -> Column:
    """Where a rule's pattern stands, as structs of first and last word; words count from 0."""
    pattern = F.concat(F.lit("(?<= )(?:"), rule["pattern"], F.lit(")(?= )"))
    found = F.regexp_extract_all(words, pattern, F.lit(0))
    between = F.split(words, pattern)
    steps = F.zip_with(F.slice(between, 1, F.size(found)), found, lambda b, m: F.struct(_spaces(b).alias("b"), _spaces(m).alias("m")))
    start = F.struct(F.lit(-1).alias("at"), F.array().cast("array<struct<first:int,last:int>>").alias("places"))
    return F.aggregate(steps, start, lambda acc, s: F.struct(
        (acc["at"] + s["b"] + s["m"]).alias("at"),
        F.concat(acc["places"], F.array(F.struct((acc["at"] + s["b"]).alias("first"), (acc["at"] + s["b"] + s["m"]).alias("last")))).alias("places"),
    ))["places"]


def detections(words: Column, rules: tuple[LicenseRule, ...]) -> Column:
    """All places of all rules whose keyword the text has, as structs with the rule's place in order."""
    every = F.array(*[F.struct(F.lit(r.label).alias("label"), F.lit(r.gate).alias("gate"), F.lit(r.keyword).alias("keyword"), F.lit(r.pattern).alias("pattern"),
                               F.lit(r.priority).alias("priority"), F.lit(r.score).alias("score")) for r in rules])
    tried = F.filter(every, lambda r: F.contains(words, F.concat(F.lit(" "), r["gate"])) & F.contains(words, F.concat(F.lit(" "), r["keyword"])))
    return F.flatten(F.transform(tried, lambda r: F.transform(places_of(words, r), lambda p: F.struct(
        p["first"].alias("first"), p["last"].alias("last"), r["priority"].alias("priority"), r["label"].alias("label"),
        r["score"].alias("score")))))


def surviving(found: Column) -> Column:
    """Detections that no other one suppresses; those of priority 0 always stay.

    A detection is suppressed by one of higher priority, or as high and longer, that contains
    it. The order of the rules decides between equals.
    """
    def over(a: Column, b: Column) -> Column:
        holds = (b["first"] <= a["first"]) & (b["last"] >= a["last"])
        longer = b["last"] - b["first"] > a["last"] - a["first"]
        return holds & ((b["priority"] > a["priority"]) | ((b["priority"] == a["priority"]) & longer))

    return F.filter(found, lambda a: (a["priority"] == 0) | ~F.exists(found, lambda b: over(a, b)))


def _labels(found: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda d: d["label"]))), ",")


def scan_licenses(docs: DataFrame, rules: tuple[LicenseRule, ...] | None = None) -> DataFrame:
    """``(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score)`` of every document.

    ``base`` columns tell where the fixed phrases stand, ``labels`` also has the licences that
    the rules find, and ``score`` is that of the surest statement, 0 without any. A null text is
    an empty one: no words, no places, empty labels.
    """
    found = docs.select("doc_id", licence_words(text_of(docs)).alias("_words"))
    rules = rules or license_rules()
    gate = F.lit(False)
    for word in sorted({r.gate for r in rules}):
        gate = gate | F.contains("_words", F.lit(f" {word}"))
    empty = F.array().cast("array<struct<first:int,last:int,priority:int,label:string,score:double>>")
    found = found.withColumn("_all", F.when(gate, detections(F.col("_words"), rules)).otherwise(empty))
    found = found.withColumn("_kept", F.when(F.size("_all") > 0, surviving(F.col("_all"))).otherwise(empty))
    found = found.withColumn("_base", F.filter("_kept", lambda d: d["priority"] == 0))
    starts = F.transform("_base", lambda d: d["first"].cast("long"))
    return found.select(
        "doc_id", F.greatest(_spaces(F.col("_words")) - 1, F.lit(0)).cast("long").alias("n_words"),
        F.size("_base").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        _labels(F.col("_base")).alias("base_labels"), _labels(F.col("_kept")).alias("labels"),
        F.coalesce(F.array_max(F.transform("_kept", lambda d: d["score"])), F.lit(0.0)).alias("score"))


def license_statements(spark, base_dir: str) -> DataFrame:
    """Licence statements of every document, with the places of the fixed phrases."""
    return scan_licenses(table(spark, base_dir, "documents"))
