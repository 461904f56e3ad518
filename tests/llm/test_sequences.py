"""Mixing and packing: budgets, whole documents and gapless sequences."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from sokvik.llm import mixing, packing


def test_mixture_meets_its_targets(spark):
    pick = random.Random(1)
    rows = [(i, "w " * pick.randrange(200), pick.choice(["a", "a", "a", "b", None])) for i in range(300)] + [(900, None, "c"), (901, "one two", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r["doc_id"]: r for r in mixing.mixture(docs).collect()}
    total, taken, target = sum(r["size"] for r in found.values()), defaultdict(int), {}
    for i, _, source in rows:
        taken[source] += found[i]["taken"]
        target[source] = found[i]["target"]
        assert 0 <= found[i]["taken"] <= 3 * found[i]["size"]
    assert sum(target.values()) == pytest.approx(total) and target["c"] == 6
    assert all(abs(taken[s] - target[s]) <= 2 for s in target)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len((r["text"] or "").split()) for r in mixed.collect()) == sum(taken.values())
    assert mixing.mixture(docs.where("false")).count() == 0


def test_plan_places_every_piece_once():
    pick = random.Random(2)
    counts: dict[int, int] = defaultdict(int)
    for _ in range(3000):
        counts[min(2048, int(pick.lognormvariate(6, 1)) + 1)] += 1
    ranks, filled = defaultdict(set), defaultdict(list)
    for length, rank, n, sequence, offset in packing.plan_packing(counts):
        for i in range(n):
            assert rank + i not in ranks[length]
            ranks[length].add(rank + i)
            filled[sequence + i].append((offset, length))
    assert {k: len(v) for k, v in ranks.items()} == counts
    for pieces in filled.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(filled) <= 1.02 * sum(k * n for k, n in counts.items()) / 2048 + 1


def test_packed_ids_are_the_tokenizers(documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["Hello  world, it's\n\n fine ", None, "", "naïve éa 12 " * 900, " x", "   "]
    found = packing.pack_documents(documents(texts)).orderBy("doc_id", "piece").collect()
    for i, text in enumerate(texts, 1):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = [r for r in found if r["doc_id"] == i]
        assert sum(r["length"] for r in pieces) == len(ids) and all(r["length"] == 2048 for r in pieces[1:])
        for r in pieces:
            assert r["ids_crc32"] == zlib.crc32(ids[r["start"]:r["start"] + r["length"]].tobytes())
