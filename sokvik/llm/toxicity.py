"""Score documents for toxic words, also when they are spelt to be missed.

A noisy-channel decoder restores obfuscated words: each written character may stand for
several letters, and a character language model picks the likeliest word. Restored words are
then weighed by how often training documents with them are toxic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property
from math import inf, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sokvik.llm.common import commonest, id_remainder, settled, table, text_of

HELD_OUT_OF = 5
#: Labelled documents that the word weights are learnt from.
TRAINING_DOCUMENTS = 20_000
#: The most frequent letter trigrams and words that are sent to the tasks; all documents are counted for them.
TRIGRAMS, KNOWN_WORDS = 200_000, 50_000
#: Word beginnings that stand for inflected and compound forms.
STEMS = (4, 5, 6)
MIN_TOXIC = 3
#: Share of toxic documents among those with a feature; copies of one toxic text make its other words look half toxic.
MIN_PRECISION = 0.9
#: Chance that a feature without meaning is taken for a toxic one, over all features tried.
FALSE_ALARM = 0.05
THRESHOLD = 0.5
#: Distinct harmless words a task remembers; when full it is emptied, which changes no result.
REMEMBERED = 500_000

#: Characters written for letters.
WRITTEN_FOR = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
               "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "*": "aeiou"}
EDGE = "^"
LETTER = r"[^\W\d_]"
SPACED = re.compile(rf"(?<![^\W_])(?:{LETTER}|[0-9@$!])(?:[ .\-_*]+(?:{LETTER}|[0-9@$!])){{2,}}(?![^\W_])")
#: Amounts, dates and the like, which are no words although digits may stand for letters.
NUMBER = re.compile(r"[+\-(#$€£]*\d[\d.,:/()+*\-]*[%$€£]?")
REPEATED = re.compile(r"(.)\1\1")
STRETCHED = re.compile(r"(.)\1{3,}")
PUNCTUATION = ".,;:?\"'()[]{}<>#%&/\\`´’“”«»…-_=~*+|!$"


def lattice(word: str) -> list[tuple[str, ...]]:
    """For each written character or run of one, the letters it may stand for."""
    steps: list[tuple[str, ...]] = []
    i = 0
    while i < len(word):
        end = i
        while end < len(word) and word[end] == word[i]:
            end += 1
        letters = word[i] if word[i].isalpha() else WRITTEN_FOR.get(word[i], "")
        if letters:
            run = end - i
            steps += [tuple(letters)] * run if run < 3 else [(*letters, *(2 * x for x in letters))]
        i = end
    return steps


class Speller:
    """Viterbi search for the likeliest letters under a trigram character model, or words under their frequencies."""

    def __init__(self, trigrams: dict[str, int], words: dict[str, int]):
        total = sum(words.values())
        self.words = {w: log(total / n) for w, n in words.items()}
        pairs: dict[str, int] = {}
        for gram, n in trigrams.items():
            pairs[gram[:2]] = pairs.get(gram[:2], 0) + n
        self.trigrams, self.pairs = trigrams, pairs

    def _cost(self, before: str, letters: str) -> float:
        cost = 0.0
        for letter in letters:
            cost -= log((self.trigrams.get(before + letter, 0) + 0.1) / (self.pairs.get(before, 0) + 5))
            before = before[1] + letter
        return cost

    def restore(self, word: str) -> str:
        """The likeliest word for what is written; a state is the last two letters."""
        best = {EDGE * 2: (0.0, "")}
        for options in lattice(word):
            reached: dict[str, tuple[float, str]] = {}
            for state, (cost, text) in best.items():
                for letters in options:
                    after = (state + letters)[-2:]
                    found = (cost + self._cost(state, letters), text + letters)
                    if after not in reached or found < reached[after]:
                        reached[after] = found
            best = reached
        return min((cost + self._cost(state, EDGE), text) for state, (cost, text) in best.items())[1]


    @cached_property
    def _beginnings(self) -> set[str]:
        return {w[:n] for w in self.words for n in range(1, len(w) + 1)}

    def split(self, written: str) -> list[str]:
        """The likeliest known words in letters that were written one by one.

        Between them may be unknown words, each as rare as the rarest known one and of random letters.
        """
        steps, digits = [], []
        for same in re.finditer(r"(.)\1*", written):
            found = lattice(same[0])
            steps += found
            digits += [same[1].isdigit()] * len(found)
        rarest, letter = max(self.words.values(), default=0.0), log(26)
        # the cheapest way to each place, and the one within an unknown word: cost, where the last word began, the word
        best = [(0.0, 0, "")] + [(inf, 0, "")] * len(steps)
        unknown, began = inf, 0
        for i in range(len(steps)):
            if best[i][0] + rarest < unknown:
                unknown, began = best[i][0] + rarest, i
            unknown += letter
            best[i + 1] = min(best[i + 1], (unknown, began, ""))
            reached = {""}
            for j in range(i, len(steps)):
                reached = {b for a in reached for x in steps[j] if (b := a + x) in self._beginnings}
                if not reached:
                    break
                if not all(digits[i:j + 1]):
                    best[j + 1] = min([best[j + 1], *((best[i][0] + self.words[w], i, w) for w in reached if w in self.words)])
        words, at = [], len(steps)
        while at:
            _, at, word = best[at]
            words.append(word)
        return [w for w in reversed(words) if w]


def features_of(word: str) -> list[str]:
    """A word itself and its beginnings."""
    return [f"{word}$", *(word[:n] for n in STEMS if len(word) > n)]


def plain_words(text: Column, shortest: int = 2) -> Column:
    """The distinct lower-case words of a text that are written with letters."""
    pattern = rf"(?<![\p{{L}}\p{{N}}])\p{{L}}{{{shortest},40}}(?![\p{{L}}\p{{N}}])"
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(pattern), F.lit(0)))


def toxic_features(labelled: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> dict[str, float]:
    """Features of ``labelled(doc_id, text, toxic)`` with the chance that a document with one is toxic.

    Features are counted over at most ``max_documents`` documents, chosen by a hash of their id.
    Only those too common in toxic documents to be there by accident are returned, so their
    number is bounded by the toxic vocabulary of that sample.
    """
    count = labelled.count()
    if count > max_documents:
        labelled = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int((1 << 20) * max_documents / count))
    words = settled(labelled.select("toxic", plain_words(F.col("text")).alias("words")))
    toxic, n = words.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    if not toxic or toxic == n:
        return {}

    def counted(rows: DataFrame) -> DataFrame:
        every = F.flatten(F.transform("words", lambda w: F.concat(F.array(F.concat(w, F.lit("$"))), F.filter(
            F.array(*[F.when(F.length(w) > k, F.substring(w, 1, k)) for k in STEMS]), lambda s: s.isNotNull()))))
        return rows.select(F.explode(F.array_distinct(every)).alias("feature")).groupBy("feature").agg(F.count("*").alias("n"))

    found = settled(counted(words.where("toxic = 1")).where(F.col("n") >= MIN_TOXIC))
    others = counted(words.where("toxic = 0")).withColumnRenamed("n", "other")
    both = found.join(others, "feature", "left").fillna(0, ["other"])
    tried, share = max(1, found.count()), toxic / n
    # Chernoff bound on as many toxic documents by accident
    total = F.col("n") + F.col("other")
    part = F.col("n") / total
    surprise = total * (part * F.log(part / share) + F.when(part < 1, (1 - part) * F.log((1 - part) / (1 - share))).otherwise(0.0))
    sure = both.where((part >= MIN_PRECISION) & (surprise > log(tried / FALSE_ALARM)))
    return {r["feature"]: (r["n"] + 0.5) / (r["n"] + r["other"] + 1) for r in sure.collect()}


def word_counts(texts: DataFrame) -> DataFrame:
    """``(w, n)``: in how many texts each word stands."""
    return settled(texts.select(F.explode(plain_words(F.col("text"), 1)).alias("w")).groupBy("w").agg(F.count("*").alias("n")))


def letter_trigrams(words: DataFrame) -> dict[str, int]:
    """The most frequent letter trigrams of counted words, with word edges."""
    edged = words.where(F.length("w") > 1).select(F.concat(F.lit(EDGE * 2), "w", F.lit(EDGE)).alias("w"), "n")
    grams = F.transform(F.sequence(F.lit(1), F.length("w") - 2), lambda i: F.substring("w", i, 3))
    counts = edged.select(F.explode(grams).alias("gram"), "n").groupBy("gram").agg(F.sum("n").alias("n"))
    return {r["gram"]: r["n"] for r in commonest(settled(counts), TRIGRAMS).collect()}


def known_words(words: DataFrame, weights: dict[str, float]) -> dict[str, int]:
    """The most frequent words with their counts, and all toxic ones."""
    known = {r["w"]: r["n"] for r in commonest(words, KNOWN_WORDS).collect()}
    return dict.fromkeys((f[:-1] for f in weights if f[-1] == "$"), min(known.values(), default=1)) | known


class ToxicityScorer:
    """Scores whole texts by the surest toxic words they hold, as written or restored."""

    def __init__(self, weights: dict[str, float], trigrams: dict[str, int], words: dict[str, int]):
        self.weights, self.speller = weights, Speller(trigrams, words)
        self.harmless: set[str] = set()

    def _word(self, word: str) -> float:
        return max((self.weights.get(f, 0.0) for f in features_of(word)), default=0.0)

    def _token(self, token: str) -> float:
        word = token.strip(PUNCTUATION)
        if word.isalpha() and not REPEATED.search(word):
            found = self._word(word)
            return found if word == token or found else self._restored(token.strip(".,;:?\"'()#%&")) if token[0] in "$!|+" else found
        return max([self._restored(word), *(self._word(part) for part in re.findall(rf"{LETTER}+", word) if len(part) > 3)])

    def _restored(self, written: str) -> float:
        written = STRETCHED.sub(r"\1\1\1", written)  # longer runs mean the same, so stretching a word hides nothing
        if not 3 <= len(written) <= 40 or NUMBER.fullmatch(written):
            return 0.0
        return self._word(self.speller.restore(written))

    def _spaced(self, run: str) -> float:
        """Letters written one by one, as a single word or as several."""
        written = re.sub(r"[ .\-_*]+", "", run)
        if written.isdigit():
            return 0.0
        return max([self._restored(written), *map(self._word, self.speller.split(written))])

    def score(self, text: str) -> float:
        text = text.lower()
        words = text.split()
        unknown = set(words).difference(self.harmless)
        chances = []
        for token in unknown:
            chance = self._token(token)
            if chance:
                chances.append(chance)
            else:
                self.harmless.add(token)
        if len(self.harmless) > REMEMBERED:
            self.harmless.clear()
        chances += map(self._spaced, SPACED.findall(text))
        clean = float(np.prod([1 - c for c in chances])) if chances else 1.0
        return 1 - 0.95 * clean  # some toxic texts have no known word


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every document.

    Word weights are learnt from labelled documents whose id has a CRC-32 that 5 doesn't
    divide; the others are held out. Ids, languages, sources and labels are no part of a
    score. A null or empty text scores 0.05, as every text without a toxic word does; without
    any toxic label all texts do.
    """
    out = F.coalesce(id_remainder(F.col("doc_id"), HELD_OUT_OF) == 0, F.lit(False))
    texts = docs.select(F.col("doc_id").cast("long"), text_of(docs).alias("text"))
    known = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    weights = toxic_features(texts.where(~out).join(known, "doc_id"))
    counted = word_counts(texts.where(~out))
    trigrams, words = letter_trigrams(counted), known_words(counted, weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = ToxicityScorer(weights, trigrams, words)
        for batch in batches:
            scores = [scorer.score(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    scored = texts.mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def remove_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below the threshold, with all their columns."""
    toxic = settled(score_toxicity(docs, labels)).where("predicted = 1").select("doc_id").distinct()
    return docs.join(toxic, "doc_id", "left_anti").select(*docs.columns)


def document_toxicity(spark, base_dir: str) -> DataFrame:
    """How likely each document is toxic, learnt from the labelled ones."""
    return score_toxicity(table(spark, base_dir, "documents"), table(spark, base_dir, "labels"))
