"""Near-duplicate groups, repeated passages and fingerprints against direct computations."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from sokvik.llm import simhash, span_dedup, spot_signatures
from sokvik.llm.common import connected_components, running_sum, table

WORDS = [f"w{i}" for i in range(400)]


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + ("." if pick.random() < 0.1 else "") for _ in range(n))


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 140)}}


def test_running_sum_over_ranges_of_keys(spark):
    rows = spark.range(500).select((F.col("id") % 3).cast("string").alias("g"), F.xxhash64("id").alias("k"), F.col("id").alias("v"))
    rows = rows.withColumn("g", F.when(F.col("g") != "2", F.col("g")))
    found = running_sum(rows, "g", "k", "v", 10_000_000).collect()
    for r in found:
        assert r["before"] == sum(x["v"] for x in found if x["g"] == r["g"] and x["k"] < r["k"])


def test_simhash_groups_equal_brute_force(spark, documents):
    base = prose(1, 400)
    texts = [base, base, base + " w1", base.replace("w5 ", "w6 ", 1), prose(2, 300), "", None, "One two", "ONE  two", "a b c d e"]
    found = {r["doc_id"]: r for r in simhash.near_duplicates(documents(texts)).collect()}
    prints = {i: int(found[i]["fingerprint"], 16) for i in found}
    assert prints == {i: simhash.fingerprint(t or "") for i, t in enumerate(texts, 1)}
    for i in found:
        reached, edge = {i}, [i]
        while edge:
            at = edge.pop()
            new = {j for j in found if (prints[at] ^ prints[j]).bit_count() <= 4} - reached
            reached |= new
            edge += new
        assert found[i]["component_id"] == min(reached)


def test_bk_tree_links_connect_a_dense_shard():
    pick = random.Random(3)
    values = list({pick.getrandbits(64) for _ in range(50)} | {sum(1 << pick.randrange(64) for _ in range(3)) for _ in range(200)})
    links = list(simhash.shard_links(values, 4))
    assert len(links) < len(values)
    group = {v: v for v in values}

    def root(v):
        return v if group[v] == v else root(group[v])

    for a, b in links:
        group[root(a)] = root(b)
    assert all(root(a) == root(b) for a in values for b in values if (a ^ b).bit_count() <= 4)


def test_one_row_of_each_group_stays(documents):
    docs = documents([prose(1, 100), prose(1, 100), prose(2, 100), None, ""])
    kept = simhash.keep_first(docs.unionAll(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3, 4]


def test_repeated_passage_goes_from_all_but_the_first(documents):
    passage = prose(9, 60) + "."
    texts = [prose(1, 50) + " " + passage + " " + prose(2, 50), prose(3, 80), "intro " + passage + " end", None, "", passage.upper()]
    found = {r["doc_id"]: r for r in span_dedup.remove_repeated_passages(documents(texts)).collect()}
    assert [found[i]["text"] for i in (1, 2, 4, 5)] == [texts[0], texts[1], None, ""]
    assert len(found[3]["text"].split()) < 20 and len(found[6]["text"].split()) < 15
    assert found[3]["n_chars"] == len(found[3]["text"]) and found[3]["removed_sentences"] > 0


@pytest.mark.parametrize("lang", ["en", "de", "fr", "es"])
def test_passages_pasted_anywhere_share_a_span(spark, small_dir, lang):
    pick = random.Random(6)
    rows = table(spark, small_dir, "documents").where(F.col("lang") == lang).orderBy("doc_id").select("text").collect()
    texts = [words for r in rows if r["text"] and len(words := r["text"].split()) > 60]
    for _ in range(200):
        words = pick.choice(texts)
        at = pick.randrange(len(words) - 51)
        passage = " ".join(words[at:at + 51])
        found = set(span_dedup.spans(" ".join(words))[0].tolist())
        for copy in (passage, passage.upper(), passage.replace(" ", "\n")):
            pasted = f"{prose(pick.random(), 30)} x{copy}x {prose(pick.random(), 30)}"
            assert found.intersection(span_dedup.spans(pasted)[0].tolist()), copy


def test_sentences_said_over_and_over_stay_once(documents):
    found = span_dedup.remove_repeated_passages(documents(["Say it again. " * 200])).first()
    assert 25 <= len(found["text"].split()) < 40


def test_sentences_join_to_the_text():
    for text in ("", " ", "a. b", "x\n\ny!", "no end", "...", "\n", "\n a\n\nb \n", "\u4e00\u3002\u4e8c\uff01\uff01 \u4e09", "Stra\u00dfe \u0130 x " * 20, prose(4, 500)):
        assert "".join(span_dedup.sentences(text)) == text


def test_fingerprints_follow_the_edit(documents):
    texts = ["The cat and the dog ran to a house on the hill " * 3, "", None, "Ein Text ohne alles", "x" * 7]
    docs = documents(texts)
    found = {r["doc_id"]: r for r in spot_signatures.edited_fingerprints(docs).collect()}
    for i, text in enumerate(texts):
        own, after = text or "", texts[(i + 1) % len(texts)] or ""
        edited = own[:len(own) - len(own) // 2] + after[:len(own) // 2]
        assert found[i + 1]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= found[i + 1]["near_edited"] <= 1
    assert found[2]["fingerprint"] == found[3]["fingerprint"] and found[2]["near_next"] == 1


def test_next_document_across_ranges(spark):
    docs = spark.range(0, 900, 3).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    found = {r["doc_id"]: r["next_text"] for r in spot_signatures.with_next(docs, ["text"], 20).collect()}
    assert found == {i: str((i + 3) % 900) for i in range(0, 900, 3)}


def test_sets_of_very_different_sizes_have_their_true_likeness(spark):
    a, b = F.array(F.lit(1)), F.sequence(F.lit(1), F.lit(200))
    found = spark.range(1).select(spot_signatures.likeness(a, b), spot_signatures.likeness(b, F.array(F.lit(0)))).first()
    assert tuple(found) == (1 / 200, 0)
