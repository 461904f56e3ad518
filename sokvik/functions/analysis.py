"""The Swedish text analyser as Spark Column expressions.

Documents and queries go through the same expressions: split into word tokens, lower-case,
drop stop words (keeping positions), and reduce each token to its Snowball Swedish stem.
Column expressions run inside the JVM, so they stay in whole-stage code generation. The index build
stems Arrow arrays of distinct tokens by the same steps.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters, combining marks and numbers.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Swedish vowels of the Snowball Swedish stemmer.
VOWELS = "aeiouyäåö"

# Step 1 endings of the Snowball Swedish stemmer, deleted when they lie in the region.
MAIN_SUFFIXES = (
    "a arna erna heterna orna ad e ade ande arne are aste en anden aren heten ern ar er heter "
    "or as arnas ernas ornas es ades andes ens arens hetens erns at andet het ast"
).split()

# Letters after which a final `s` is deleted in step 1.
S_ENDING_LETTERS = "bcdfghjklmnoprtvy"

# Step 2 consonant pairs whose last letter is dropped.
CONSONANT_PAIRS = "dd gd nn dt gt kt tt".split()

# Step 3 endings: the first three are deleted, the last two lose their final letter.
OTHER_SUFFIXES = "lig ig els löst fullt".split()


# Snowball's Swedish stop-word list (114 words), as shipped with Spark ML's StopWordsRemover.
SWEDISH_STOP_WORDS = tuple("""
och det att i en jag hon som han på den med var sig för så till är men ett om hade de av icke mig du
henne då sin nu har inte hans honom skulle hennes där min man ej vid kunde något från ut när efter upp
vi dem vara vad över än dig kan sina här ha mot alla under någon eller allt mycket sedan ju denna själv
detta åt utan varit hur ingen mitt ni bli blev oss din dessa några deras blir mina samma vilken er sådan
vår blivit dess inom mellan sådant varför varje vilka ditt vem vilket sitta sådana vart dina vars vårt
våra ert era vilkas
""".split())


def swedish_stop_words() -> tuple[str, ...]:
    """The Swedish stop-word list used for documents and queries."""
    return SWEDISH_STOP_WORDS


# Analysers: ``swedish`` drops stop words and stems; ``simple`` keeps lower-cased tokens as they are.
ANALYZERS = ("swedish", "simple")


def check_analyzer(analyzer: str) -> str:
    if analyzer not in ANALYZERS:
        raise ValueError(f"unknown analyser: {analyzer!r}")
    return analyzer


def stop_words(analyzer: str = "swedish") -> tuple[str, ...]:
    """Tokens the analyser drops (keeping the positions of the others)."""
    return SWEDISH_STOP_WORDS if check_analyzer(analyzer) == "swedish" else ()


def term_of(token: Column, analyzer: str = "swedish") -> Column:
    """The indexed term of a lower-case token under the analyser."""
    return swedish_stem(token) if check_analyzer(analyzer) == "swedish" else token


def tokens_of(text: Column) -> Column:
    """Array of the original-case word tokens of ``text``, in order."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN_PATTERN), 0)


def separators_of(text: Column) -> Column:
    """Array of the text between tokens: element i precedes token i; one more than tokens."""
    return F.split(F.coalesce(text, F.lit("")), TOKEN_PATTERN, -1)


def lower_text(text: Column) -> Column:
    """The lower-cased word tokens of ``text`` with single spaces between them.

    Lower-casing looks at neighbouring letters but never past a space, so each token comes out as if by itself.
    """
    return F.lower(F.array_join(tokens_of(text), " "))


def lower_tokens(text: Column) -> Column:
    """Array of the lower-cased word tokens of ``text``."""
    return F.array_remove(F.split(lower_text(text), " "), "")


def is_stop_word(token: Column) -> Column:
    return token.isin(list(swedish_stop_words()))


def _alternation(words) -> str:
    return "|".join(sorted(words, key=lambda w: (-len(w), w)))


# Marker put between a word's head and its region; never part of a token.
MARK = "\u0001"


def stem_steps() -> list[tuple[str, tuple[int, ...], bool]]:
    """The stemmer as ``(pattern, groups, mark)`` steps of an end-anchored regex replace.

    Each step replaces the whole match by the listed groups in order, followed by the region
    marker when ``mark`` is set. The patterns use no lookaround, so the same steps run in
    Java's and in RE2's regex engines.
    """
    v, nv = f"[{VOWELS}]", f"[^{VOWELS}]"
    s_end = f"[{S_ENDING_LETTERS}]"
    region_start = f"[^{MARK}]*{MARK}"
    pairs = "|".join(f"({a}){b}" for a, b in CONSONANT_PAIRS)
    return [
        (f"^(.*?{v}{nv})", (1,), True),
        (f"^([^{MARK}]{{2}}){MARK}(.)", (1, 2), True),
        (f"^([^{MARK}]*)$", (1,), True),
        (f"^(?:({region_start}.*?)(?:{_alternation(MAIN_SUFFIXES)})|(.*{s_end}{MARK}|{region_start}.*{s_end})s)$",
         (1, 2), False),
        (f"^({region_start}.*?)(?:{pairs})$", tuple(range(1, len(CONSONANT_PAIRS) + 2)), False),
        (f"^({region_start}.*?)(?:(?:lig|ig|els)|(lös)t|(full)t)$", (1, 2, 3), False),
    ]


def swedish_stem(token: Column) -> Column:
    """Snowball Swedish stem of a lower-case token.

    The region starts after the first non-vowel that follows a vowel, and no earlier than the
    fourth letter. A marker character is put at the region's start, so each step is one
    end-anchored ``regexp_replace`` whose lazy prefix makes it remove the longest listed ending
    lying wholly after the marker. Each step reads the previous one once, so the expression
    stays small enough for whole-stage code generation.
    """
    w = token
    for pattern, groups, mark in stem_steps():
        w = F.regexp_replace(w, pattern, "".join(f"${g}" for g in groups) + (MARK if mark else ""))
    return F.replace(w, F.lit(MARK), F.lit(""))


def terms_of_array(tokens: pa.Array, analyzer: str = "swedish") -> pa.Array:
    """The indexed terms of an Arrow array of lower-case tokens, equal to those of ``term_of``."""
    if check_analyzer(analyzer) == "swedish":
        for pattern, groups, mark in stem_steps():
            kept = "".join(f"\\{g}" for g in groups) + (MARK if mark else "")
            tokens = pc.replace_substring_regex(tokens, pattern, kept)
        tokens = pc.replace_substring(tokens, MARK, "")
    return tokens
