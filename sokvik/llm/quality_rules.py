"""Learn an ordered list of readable threshold rules that tell poor documents from good ones."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sokvik.llm.common import UPPER, settled, table, text_of

LETTERS_OF_WORDS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

#: Measures the rules may test, each a share or a mean that doesn't grow with the text.
MEASURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "distinct_share": "n_distinct / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
}

MIN_WORDS = 50
MAX_REPEATED = 50  # percent
BINS = 32
MAX_RULES = 12
MAX_CONDITIONS = 3
MIN_COVERED = 5
MIN_PRECISION = 0.8


class Condition(NamedTuple):
    measure: str
    above: bool
    threshold: float

    def column(self) -> Column:
        return F.col(self.measure) > self.threshold if self.above else F.col(self.measure) <= self.threshold


def all_of(rule: list[Condition]) -> Column:
    met = F.lit(True)
    for condition in rule:
        met = met & condition.column()
    return met


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts of every whole text, by which its quality is judged.

    Repeated words are those in a run of three words that the text has twice or more. Runs are
    found by sorting their hashes, packed with their positions, and compared word by word
    where hashes meet.
    """
    position = (1 << 24) - 1
    text = text_of(docs)
    lines = F.filter(F.split(F.col("_text"), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    df = docs.select("doc_id", text.alias("_text"))
    df = df.withColumn("_words", F.filter(F.split("_text", r"[\x20\x09-\x0D]+"), lambda w: w != "")).withColumn("_lines", lines)
    words = F.col("_words")
    runs = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), lambda w, i: F.shiftleft(
        F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)), 24).bitwiseOR(i.cast("long")))
    df = df.withColumn("_runs", F.sort_array(runs))
    sorted_runs = F.col("_runs")

    def same(a: Column, b: Column) -> Column:
        i, j = (v.bitwiseAND(F.lit(position)).cast("int") for v in (a, b))
        met = F.shiftright(a, 24) == F.shiftright(b, 24)
        for k in range(3):
            met = met & (F.get(words, i + k) == F.get(words, j + k))
        return F.coalesce(met, F.lit(False))

    twice = F.filter(sorted_runs, lambda v, k: same(v, F.get(sorted_runs, k + 1)) | same(v, F.get(sorted_runs, k - 1)))
    df = df.withColumn("_twice", F.sort_array(F.transform(twice, lambda v: v.bitwiseAND(F.lit(position)))))
    at = F.col("_twice")
    covered = F.aggregate(F.transform(at, lambda p, k: F.least(F.coalesce(F.get(at, k + 1) - p, F.lit(3)), F.lit(3))),
                          F.lit(0).cast("long"), lambda total, n: total + n)
    length = F.length("_text")

    def count_of(characters: str) -> Column:
        return (length - F.length(F.translate("_text", characters, ""))).cast("long")

    return df.select(
        "doc_id", F.size("_words").cast("long").alias("n_words"), (length - count_of(LETTERS_OF_WORDS)).cast("long").alias("word_chars"),
        count_of(SYMBOLS).alias("n_symbols"), (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"), F.size("_lines").cast("long").alias("n_lines"), count_of(UPPER).alias("n_upper"),
        count_of("!?").alias("n_marks"), F.size(F.array_distinct("_words")).cast("long").alias("n_distinct"))


def with_measures(statistics: DataFrame) -> DataFrame:
    return statistics.withColumns({name: F.expr(f"double({rule})") for name, rule in MEASURES.items()})


def _bin(measure: str, thresholds: list[float]) -> Column:
    """How many of the ascending thresholds lie below a measure."""
    below = F.filter(F.array(*map(F.lit, thresholds)), lambda threshold: threshold < F.col(measure))
    return F.struct(F.lit(measure).alias("measure"), F.size(below).alias("bin"))


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]], poor: int, everything: int) -> Condition | None:
    """The threshold that best separates poor rows, from one grouped count by measure and bin."""
    counts = rows.select("poor", F.explode("bins").alias("b")).groupBy("b.measure", "b.bin").agg(
        F.sum("poor").alias("poor"), F.count("*").alias("n")).collect()
    best, gained = None, 0.0
    for measure, thresholds in cuts.items():
        by_bin = {r["bin"]: (r["poor"], r["n"]) for r in counts if r["measure"] == measure}
        low_poor = low = 0
        for i, threshold in enumerate(thresholds):
            low_poor, low = low_poor + by_bin.get(i, (0, 0))[0], low + by_bin.get(i, (0, 0))[1]
            for above, p, n in ((False, low_poor, low), (True, poor - low_poor, everything - low)):
                if p >= MIN_COVERED and n < everything:
                    gain = p * ((p + 0.5) / (n + 1) - (poor + 0.5) / (everything + 1))
                    if gain > gained:
                        best, gained = Condition(measure, above, threshold), gain
    return best


def learn_rules(labelled: DataFrame) -> list[list[Condition]]:
    """Rules for ``poor`` rows (0 or 1), learnt by sequential covering from labelled measures.

    Each rule grows by the condition that gains most on two thirds of the rows, and its last
    conditions are pruned while the other third does not need them. The rows it covers are
    then set aside for the next rule. Only counts by bin reach the driver.
    """
    labelled = settled(labelled.select("poor", (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("pruning"), *MEASURES))
    points = [i / BINS for i in range(1, BINS)]
    both = [labelled.where(f"poor = {k}").agg(*[F.percentile_approx(m, points, 1000).alias(m) for m in MEASURES]).first() for k in (0, 1)]
    edges = {m: sorted({v for r in both for v in r[m] or []}) for m in MEASURES}
    cuts = {m: [(a + b) / 2 for a, b in zip(e, e[1:])] or e for m, e in edges.items()}
    rules: list[list[Condition]] = []
    if not any(cuts.values()):
        return rules
    left = settled(labelled.withColumn("bins", F.array(*[_bin(m, c) for m, c in cuts.items() if c])))
    while len(rules) < MAX_RULES:
        rule: list[Condition] = []
        while len(rule) < MAX_CONDITIONS:
            covered = left.where(~F.col("pruning")).where(all_of(rule))
            poor, n = covered.agg(F.coalesce(F.sum("poor"), F.lit(0)), F.count("*")).first()
            if poor < MIN_COVERED or poor == n:
                break
            condition = _best_condition(covered, cuts, poor, n)
            if condition is None:
                break
            rule.append(condition)
        if not rule:
            break
        begun = [all_of(rule[:i]) for i in range(1, len(rule) + 1)]
        tested = left.agg(*[F.struct(F.count_if(c & F.col("pruning") & (F.col("poor") == 1)), F.count_if(c & F.col("pruning")),
                                     F.count_if(c & (F.col("poor") == 1)), F.count_if(c)) for c in begun]).first()
        worth = [(p + 1) / (n + 2) for p, n, _, _ in tested]
        kept = worth.index(max(worth))
        _, _, poor, n = tested[kept]
        if poor < MIN_PRECISION * n:
            break
        rules.append(rule[:kept + 1])
        left = left.where(~all_of(rules[-1]))
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """The ordered rules as one conditional expression: the number of the first rule met, else 0."""
    found = F.lit(0)
    for number, rule in reversed(list(enumerate(rules, 1))):
        found = F.when(all_of(rule), number).otherwise(found)
    return found


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics of every document, whether it fails the fixed limits, and whether it is kept.

    A document fails if it has under 50 words or if over half of its words are in repeated runs.
    The others are kept unless a learnt rule, whose number is in ``rule``, finds them poor.
    ``labels(doc_id, quality)`` has 0 for poor documents; null labels are left out, and without
    any poor one nothing is learnt. A null text is an empty one. Extra columns are ignored.
    """
    statistics = settled(text_statistics(docs))
    measured = with_measures(statistics)
    known = labels.where("quality IS NOT NULL").groupBy("doc_id").agg((1 - F.max("quality")).alias("poor"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    rules = learn_rules(measured.where(~failed).join(known, "doc_id"))
    judged = measured.withColumn("rule", verdict(rules)).withColumn("base_failed", failed)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & (F.col("rule") == 0)).alias("kept"), "rule")


def document_quality(spark, base_dir: str) -> DataFrame:
    """Which documents are good enough to train on, by fixed limits and learnt rules."""
    return judge_quality(table(spark, base_dir, "documents"), table(spark, base_dir, "labels"))
