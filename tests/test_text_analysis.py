"""Analyser, cleaning and key derivations on hand-made values."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sokvik.functions import analysis as A
from sokvik.functions import text as X

STEMS = {
    "katter": "katt", "fjordarna": "fjord", "fåordig": "fåord", "utredningens": "utredning",
    "polis": "polis", "hunds": "hund", "personligt": "person", "träd": "träd", "hundar": "hund",
    "domstolen": "domstol", "tröst": "tröst", "trist": "trist", "havsörn": "havsörn",
    "rymdforskning": "rymdforskning", "integritet": "integritet", "ab": "ab", "s": "s", "": "",
}


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return {r[0]: r[1] for r in df.select("v", expr(F.col("v"))).collect()}


def test_swedish_stems(spark):
    got = _one_col(spark, list(STEMS), A.swedish_stem)
    assert got == STEMS


def test_terms_of_an_array_equal_those_of_a_column():
    assert A.terms_of_array(pa.array(list(STEMS))).to_pylist() == list(STEMS.values())
    assert A.terms_of_array(pa.array(["katter", "och"]), "simple").to_pylist() == ["katter", "och"]


def test_stem_is_a_prefix_of_the_token(spark):
    words = ["bröllops", "fullt", "löst", "anden", "arnas", "heterna", "klokhet", "bilagorna", "tt", "äädd"]
    got = _one_col(spark, words, A.swedish_stem)
    for w in words:
        assert w.startswith(got[w])


def test_tokens_split_on_non_letters_and_keep_marks(spark):
    df = spark.createDataFrame([("EU:s 3,14 Åre-fjäll å",)], "t string")
    toks = df.select(A.lower_tokens(F.col("t"))).first()[0]
    assert toks == ["eu", "s", "3", "14", "åre", "fjäll", "å"]


def test_stop_list_is_the_swedish_snowball_list():
    words = A.swedish_stop_words()
    assert len(words) == 114
    assert {"och", "i", "att", "det", "som", "en", "på", "är"} <= set(words)


@pytest.mark.parametrize("text,cleaned", [
    ("ut-\nredning", "utredning"),
    ("ut-\r\nredning", "ut redning"),
    ("barn- och unga", "barn- och unga"),
    ("hälso- eller sjukvård", "hälsoeller sjukvård"),
    ("a - b", "a b"),
    ("BARN- OCH UNGA", "BARNOCH UNGA"),
    ("a\fb", "a\fb"),
    (None, None),
])
def test_page_text_cleaning(spark, text, cleaned):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(X.clean_page_text(F.col("t"))).first()[0] == cleaned


def test_flatten_keeps_length(spark):
    df = spark.createDataFrame([("a\r\nb\nc\r",)], "t string")
    assert df.select(X.flatten_newlines_col(F.col("t"))).first()[0] == "a  b c "


@pytest.mark.parametrize("number,key", [
    ("50", "1922:050"), ("1 första serien", "1922:001"), ("12 del 3", "1922:123"),
    ("1234", "1922:1234"), ("bilaga", "1922:000"), (None, "1922:000"),
])
def test_year_number_key(spark, number, key):
    df = spark.createDataFrame([(1922, number)], "y int, n string")
    assert df.select(X.year_number_key_col(F.col("y"), F.col("n"))).first()[0] == key


@pytest.mark.parametrize("url,urn", [
    ("http://r.example.org/resolve?urn=urn:nbn:se:x-1", "urn:nbn:se:x-1"),
    ("http://r.example.org/resolve?lang=sv&urn=urn%3Anbn%3Ase%3Ax-2&urn=other", "urn:nbn:se:x-2"),
    ("http://r.example.org/resolve?urn=a+b#urn=c", "a b"),
    ("http://r.example.org/resolve?urn=", None),
    ("http://r.example.org/resolve?xurn=1", None),
    ("http://r.example.org/resolve", None),
])
def test_url_query_param(spark, url, urn):
    df = spark.createDataFrame([(url,)], "u string")
    assert df.select(X.url_query_param_col(F.col("u"))).first()[0] == urn


def test_sanitize_keeps_only_em(spark):
    df = spark.createDataFrame([("<b>x</b> & <em>y</em>",), ("plain",), (None,)], "t string")
    got = [r[0] for r in df.select(X.sanitize_col(F.col("t"))).collect()]
    assert got == ["&lt;b&gt;x&lt;/b&gt; &amp; <em>y</em>", "plain", None]


def test_citations(spark):
    df = spark.createDataFrame([("sou", 2007, "100"), ("ds", 2001, "7"), ("prop", 1999, "3")], "t string, y int, n string")
    got = [r[0] for r in df.select(X.citation_col(F.col("t"), F.col("y"), F.col("n"))).collect()]
    assert got == ["SOU 2007:100", "Ds 2001:7", "prop 1999:3"]


def _python_stem(w: str) -> str:
    """Snowball Swedish, written directly from the algorithm's description."""
    vowels = set(A.VOWELS)
    p1 = len(w)
    for i in range(1, len(w)):
        if w[i - 1] in vowels and w[i] not in vowels:
            p1 = i + 1
            break
    p1 = max(p1, 3)

    def in_region(suffix: str, word: str) -> bool:
        return word.endswith(suffix) and len(word) - len(suffix) >= p1

    endings = [e for e in A.MAIN_SUFFIXES + ["s"] if in_region(e, w)]
    if endings:
        e = max(endings, key=len)
        if e != "s":
            w = w[: -len(e)]
        elif len(w) >= 2 and w[-2] in A.S_ENDING_LETTERS:
            w = w[:-1]
    if any(in_region(pair, w) for pair in A.CONSONANT_PAIRS):
        w = w[:-1]
    endings = [e for e in A.OTHER_SUFFIXES if in_region(e, w)]
    if endings:
        e = max(endings, key=len)
        w = w[:-1] if e in ("löst", "fullt") else w[: -len(e)]
    return w


def test_stems_agree_with_a_direct_implementation(spark, small_dir):
    from sokvik.operators import index as IX
    from sokvik.sources.tables import read_documents

    vocab = IX.stem_vocabulary(IX.remove_stopwords(IX.tokenize(IX.to_search_documents(read_documents(spark, small_dir)))))
    rows = vocab.collect()
    assert len(rows) > 1000
    extra = ["bröllops", "fullt", "fulltt", "löst", "ålöst", "anden", "arnas", "heterna", "klokhet", "bilagorna",
             "tt", "äädd", "abakus", "aaas", "hetens", "kattens", "lagligt", "läsligheten"]
    got = _one_col(spark, extra, A.swedish_stem)
    bad = [(r["token"], r["stem"], _python_stem(r["token"])) for r in rows if r["stem"] != _python_stem(r["token"])]
    bad += [(w, got[w], _python_stem(w)) for w in extra if got[w] != _python_stem(w)]
    assert bad == []


def test_words_are_lower_cased_as_if_each_stood_alone(spark):
    values = ["ΑΣ'Α ΟΔΟΣ. ΣΑΣ:Σ", "İstanbul  ÅÄÖ-1²\n", " ", "", None]
    lowered = _one_col(spark, values, A.lower_text)
    assert lowered == {values[0]: "ας α οδος σας σ", values[1]: "i̇stanbul åäö 1²", " ": "", "": "", None: ""}
    assert _one_col(spark, values, A.lower_tokens) == {v: low.split() for v, low in lowered.items()}
