"""Mix sources of documents to target weights, measured in words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sokvik.llm.common import WHITE, WORD, running_sum, settled, table, text_of
from sokvik.operators.ingest import broadcast_if_small
from sokvik.operators.results import global_rank

WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
SEED = 20


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def _random_key() -> Column:
    return F.xxhash64(F.lit(SEED), "doc_id")


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``(source, source_size, target)``: every source's share of all words.

    Sources in code-point order, null last, take the weights in turn. A target stops at
    ``max_epochs`` times the source's size; what is cut off is shared again by weight among the
    others. The common factor of the uncapped targets is found by repeated sums over the
    table of sources, each of which caps at least one more source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = global_rank(totals, [F.col("source").asc_nulls_last()], "place")
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") - 1) % len(weights) + 1)
    shares = settled(ranked.select("source", "source_size", turn.alias("weight"),
                                   (F.col("source_size") * float(max_epochs)).alias("most")))
    everything = shares.agg(F.sum("source_size")).first()[0] or 0
    factor, capped = 0.0, -1
    while True:
        full = F.col("weight") * factor >= F.col("most")
        n, fixed, weight = shares.agg(F.count_if(full), F.sum(F.when(full, F.col("most")).otherwise(0.0)),
                                      F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        if n == capped or not weight:
            break
        factor, capped = (everything - fixed) / weight, n
    return shares.select("source", "source_size", F.least(F.col("weight") * factor, "most").alias("target"))


def source_cuts(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Where each source's last, partial epoch ends.

    Documents are ordered by a hash-random key. All of them are taken ``epochs`` times; those
    with a key below ``cut`` once more; at ``cut`` itself ``share`` of the words are taken.
    """
    keyed = settled(sizes.groupBy("source", _random_key().alias("key")).agg(F.sum("size").alias("size")))
    sums = running_sum(keyed, "source", "key", "size", keyed.count())
    goal = targets.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size")))
                              .otherwise(0).cast("int"))
    goal = goal.withColumn("rest", F.round("target").cast("long") - F.col("epochs") * F.col("source_size"))
    goal = settled(goal)
    at = sums.join(broadcast_if_small(goal.select(F.col("source").alias("_source"), "rest")), F.col("source").eqNullSafe(F.col("_source")))
    at = at.where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("size") >= F.col("rest")))
    at = at.select("_source", F.col("key").alias("cut"), ((F.col("rest") - F.col("before")) / F.col("size")).alias("share"))
    return settled(goal.join(at, F.col("source").eqNullSafe(F.col("_source")), "left")
                   .select("source", "source_size", "target", "epochs", "cut", "share"))


def _with_cuts(docs: DataFrame, cuts: DataFrame) -> DataFrame:
    """Add ``_epochs`` and ``_partial``, the words of the partial epoch, to documents with a ``_size``."""
    own = cuts.select(*[F.col(c).alias(f"_{c}") for c in cuts.columns])
    key = _random_key()
    partial = (F.when(key < F.col("_cut"), F.col("_size"))
               .when(key == F.col("_cut"), F.round(F.col("_size") * F.col("_share")).cast("long")).otherwise(F.lit(0)))
    return docs.join(broadcast_if_small(own), docs["source"].eqNullSafe(own["_source"])).withColumn("_partial", partial)


def mixture(docs: DataFrame, weights=WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)`` for every document.

    ``taken`` counts the words that the mix takes of a document, repeats included. A null text
    has size 0; a null source is a source of its own; rows with one id share its place in the
    random order, and the words cut there are shared among them. An empty table gives no rows.
    """
    sizes = settled(docs.select("doc_id", "source", word_count(text_of(docs)).alias("size")))
    cuts = source_cuts(sizes, source_targets(sizes, weights, max_epochs))
    mixed = _with_cuts(sizes.withColumnRenamed("size", "_size"), cuts)
    return mixed.select("doc_id", F.col("_size").alias("size"), F.col("_source_size").alias("source_size"),
                        F.col("_target").alias("target"),
                        (F.col("_size") * F.col("_epochs") + F.col("_partial")).alias("taken"))


def mix_documents(docs: DataFrame, weights=WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """The mixed corpus itself, with the columns of ``docs``: a document taken twice has two rows.

    The one document at which a source's budget ends gives its first words only. Texts are
    never shuffled: each row is placed by its own key against the small table of cuts.
    """
    text = text_of(docs)
    sizes = settled(docs.select("doc_id", "source", word_count(text).alias("size")))
    cuts = source_cuts(sizes, source_targets(sizes, weights, max_epochs))
    mixed = _with_cuts(docs.withColumn("_size", word_count(text)), cuts)
    whole = F.col("_epochs") + (F.col("_partial") >= F.greatest("_size", F.lit(1))).cast("int")
    words = F.regexp_extract_all("text", F.lit(f"[{WHITE}]*{WORD}"), F.lit(0))
    begun = F.array_join(F.slice(words, 1, F.col("_partial").cast("int")), "")
    cut = (F.col("_partial") > 0) & (F.col("_partial") < F.col("_size"))
    copies = F.concat(F.array_repeat(F.lit(False), whole), F.when(cut, F.array(F.lit(True))).otherwise(F.array().cast("array<boolean>")))
    taken = mixed.select("*", F.explode(copies).alias("_begun"))
    new_text = F.when(F.col("_begun"), begun).otherwise(F.col("text"))
    columns = {"text": new_text}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(F.col("_begun"), F.length(begun).cast("long")).otherwise(F.col("n_chars"))
    return taken.withColumns(columns).select(*docs.columns)


def source_mixture(spark, base_dir: str) -> DataFrame:
    """How many words a mix of all documents by source takes of each document."""
    return mixture(table(spark, base_dir, "documents"))
