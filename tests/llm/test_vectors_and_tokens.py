"""Whitened vectors, near-duplicate vectors and token alignment against direct computations."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sokvik.llm import alignment, vector_duplicates, whitening

ROWS = "vec_id long, label int, embedding array<float>"


def near_copies(pick, base, n: int, cosine: float):
    """Vectors that have about the given cosine with ``base``."""
    side = pick.normal(size=(n, len(base)))
    side -= np.outer(side @ base, base) / (base @ base)
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    return cosine * base / np.linalg.norm(base) + np.sqrt(1 - cosine ** 2) * side


@pytest.fixture(scope="module")
def vectors():
    """Two groups of near copies, pairs at the threshold, exact copies and unrelated vectors."""
    pick = np.random.default_rng(5)
    single = pick.normal(size=(300, 32))
    rows = [*single, *near_copies(pick, single[0], 60, 0.996), *near_copies(pick, single[1], 40, 0.985), *single[2:5], *3 * single[2:5]]
    rows += [v for base in single[10:40] for v in near_copies(pick, base, 1, pick.uniform(0.976, 0.984))]
    return np.array(rows, np.float32)


def brute_force(rows):
    """``n_links`` and the smallest id reached of every row of ``(id, label, vector)``."""
    x = vector_duplicates.unit(np.stack([v for *_, v in rows]))
    labels = np.array([label for _, label, _ in rows])
    near = (x @ x.T >= 0.98) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(near, False)
    ids = np.array([i for i, *_ in rows])
    return {int(i): (int(n), int(least)) for i, n, least in zip(ids, near.sum(1), vector_duplicates.smallest_reached(near, ids))}


def test_vector_groups_equal_brute_force(spark, vectors):
    rows = [(i, i % 7 // 4, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, 0, None), (1001, 0, []), (1002, 0, [0.0] * 32), (1003, None, rows[0][2]), (1004, 0, [float("nan")] * 32),
           (1005, 0, [None] * 32), (1006, 0, [1.0, 2.0]), (1007, 0, [2.0, 4.0]), (1008, 0, [float("inf")] + [1.0] * 31)]
    expected = brute_force(rows) | {i: (0, i) for i, *_ in odd} | {1006: (1, 1006), 1007: (1, 1006)}
    frame = spark.createDataFrame([*rows, *odd, rows[3]], ROWS).withColumn("component", F.lit(1)).withColumn("size", F.lit("x"))
    found = vector_duplicates.near_duplicate_vectors(frame).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == expected
    assert len(found) == len(expected) and all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found)


@pytest.mark.parametrize("block", [7, 50, 1000])
def test_blocks_of_large_groups_count_every_link(spark, vectors, block):
    rows = [(i, 0, v.tolist()) for i, v in enumerate(vectors)]
    members = spark.createDataFrame(rows, "vec_id long, label string, embedding array<float>").select(
        "label", F.lit(32).alias("size"), F.lit(0).cast("long").alias("code_group"), F.lit(len(rows)).cast("long").alias("n"), "vec_id", "embedding")
    found = vector_duplicates.group_links(members, block=block).groupBy("vec_id").agg(F.sum("links").alias("n")).collect()
    assert {r["vec_id"]: r["n"] for r in found if r["n"]} == {i: n for i, (n, _) in brute_force(rows).items() if n}


def test_keys_with_many_codes_link_the_same_groups(monkeypatch):
    pick = np.random.default_rng(2)
    first = np.array([c ^ 1 << int(bit) for c in pick.integers(0, 1 << 62, 20) for bit in pick.permutation(62)[:40]])
    second = np.repeat(pick.integers(0, 1 << 62, 20), 40)

    def groups():
        of = {int(v): int(v) for v in first}
        for a, b in zip(*vector_duplicates.table_links(first, second)):
            a, b = of[int(a)], of[int(b)]
            of = {v: min(a, b) if g in (a, b) else g for v, g in of.items()}
        return of

    small = groups()
    monkeypatch.setattr(vector_duplicates, "BLOCK", 10)
    assert groups() == small and len(set(small.values())) == 20


def test_no_vectors(spark):
    empty = spark.createDataFrame([], ROWS)
    assert vector_duplicates.near_duplicate_vectors(empty).count() == whitening.whiten(empty).count() == 0


def test_whitened_vectors_equal_a_direct_computation(spark, vectors):
    rows = [(i, 0, (v * (1 + np.arange(32) % 5)).tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, 0, None), (1001, 0, [float("nan")] * 32), (1002, 0, [None] * 32), (1003, 0, [1.0]), (1004, 0, []), (1005, 0, [1e30] * 32)]
    frame = spark.createDataFrame([*rows, *odd], ROWS).withColumn("x", F.lit(1))
    found = {(r["vec_id"], r["component"]): r for r in whitening.whiten(frame).collect()}
    x = np.floor(256 * np.array([v for *_, v in rows], np.float32).astype(float)).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert set(found) == {(i, c) for i, *_ in rows for c in (1, 2, 3, 4)}
    for c in (1, 2, 3, 4):
        own = (x - sums / n) @ axes[:, -c] / np.sqrt(values[-c])
        got = np.array([found[i, c]["whitened"] for i, *_ in rows])
        assert min(np.abs(got - own).max(), np.abs(got + own).max()) < 1e-8
        assert found[0, c]["explained"] == pytest.approx(values[-c] / values.sum(), rel=1e-9)
    for i, *_ in rows:
        assert found[i, 1]["deviation"] == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums)) and found[i, 1]["n"] == n
    assert found[0, 1]["identity_error"] < 1e-9


def test_whitening_leaves_out_directions_without_variance(spark):
    rows = [(i, 0, [float(i), 2.0 * i, 7.0]) for i in range(5)]
    found = whitening.whiten(spark.createDataFrame(rows + rows, ROWS)).collect()
    assert len(found) == 10 and {r["component"] for r in found} == {1} and {r["n"] for r in found} == {5}
    assert whitening.whiten(spark.createDataFrame(rows[:1], ROWS)).count() == 0


def test_alignment_equals_direct_counts(spark, documents):
    texts = ["The cats' hats cost 12,50 €.\n\tStraße, naïve façade - 東京", "a  b   c", "", None, "x" * 3000, "▁not the same", "<s> and <0x41> </s>",
             "The cats sat. " * 50, "\x00 \r\n  ", "the cats", " lead", "😀😀 <|endoftext|>", "Überraschungsfeuerwerke überall"]
    folder = os.environ["TOKENIZER_DIR"]
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECES))
    a_words, b_words = alignment.byte_words(os.path.join(folder, alignment.VOCABULARY)), alignment.piece_words(second)

    def spans(ids, words):
        at, out = 0, []
        for i in ids:
            out.append((at, at := at + len(words[i]), i))
        return out

    expected, counts = {}, Counter()
    for doc_id, text in enumerate(texts, 1):
        a = spans(first.encode(" " + (text or ""), add_special_tokens=False).ids, a_words)
        b = spans(second.encode(text or ""), b_words)
        whole = b" " + (text or "").encode()
        if not text or b"".join(b_words[i] for *_, i in b) != whole:
            expected[doc_id] = (0, 0, 0, [], "")
            continue
        ends = sorted({end for _, end, _ in a} & {end for _, end, _ in b})
        groups, start = [], 0
        for end in ends:
            groups.append("|".join(",".join(str(i) for low, high, i in own if start <= low and high <= end) for own in (a, b)))
            start = end
        links = [(i, j) for low, high, i in a for other, end, j in b if max(low, other) < min(high, end)]
        counts.update(links)
        expected[doc_id] = (len(a), len(b), len(ends), links, hashlib.sha256(";".join(groups).encode()).hexdigest())
    most = {j: max(n for (_, other), n in counts.items() if other == j) for _, j in counts}
    docs = documents(texts).withColumn("best", F.lit(1)).withColumn("pairs", F.lit(2))
    for held in (alignment.HELD, 20, 0):
        found = alignment.align_tokenizers(docs, held=held).collect()
        assert {r["doc_id"]: tuple(r)[1:] for r in found} == {
            i: (n_a, n_b, n_groups, len(links), sum(counts[link] == most[link[1]] for link in links), sum(counts[link] for link in links), digest)
            for i, (n_a, n_b, n_groups, links, digest) in expected.items()}
    assert alignment.align_tokenizers(documents([])).count() == 0


def test_overlaps_cut_at_every_end():
    at_a, at_b, closing = alignment.overlaps(np.array([2, 5, 9]), np.array([3, 5, 6, 9]))
    assert list(zip(at_a.tolist(), at_b.tolist(), closing.tolist())) == [
        (0, 0, False), (1, 0, False), (1, 1, True), (2, 2, False), (2, 3, True)]
