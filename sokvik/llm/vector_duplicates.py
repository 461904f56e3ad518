"""Near-duplicate embedding vectors by binary codes and exact cosines.

A rotation learnt by iterative quantisation turns each vector into a balanced binary code.
Codes that agree in a block of bits meet in a Hamming table, and those that differ in few of
all bits are joined into groups. Inside a group the original vectors decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sokvik.llm.common import connected_components, settled, table

COSINE = 0.98
#: Vectors that the rotation is learnt from, about; all vectors are coded and searched.
SAMPLE = 8192
ROTATIONS = 50
#: Bits in which the 128-bit codes of linked vectors may differ; at a cosine of 0.98 about 8 do.
RADIUS = 24
#: Vectors that are compared with each other at once; larger groups are cut into blocks.
BLOCK = 2048
#: Above so many rows, tables use longer blocks of bits, so that fewer unrelated codes meet.
WIDE_FROM = 1 << 27

GROUP = ["label", "size", "code_group"]

#: Each word of a code comes with the bits that near vectors most likely have otherwise.
CODED = "vec_id long, label string, size int, first long, first_a long, first_b long, second long, second_a long, second_b long"


def comparable(vector: Column) -> Column:
    """Whether a vector is there, all its entries are finite, and one is not zero."""
    finite = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda c: c != 0), F.lit(False))


def unit(vectors) -> np.ndarray:
    """Rows scaled to length 1, in double precision."""
    x = np.asarray(vectors, np.float64)
    x = x / np.abs(x).max(1, keepdims=True)  # else squares of very small or large entries vanish or overflow
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def learn_rotations(sample: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The mean, and a matrix whose products' signs are 128 balanced bits.

    Iterative quantisation: on the leading principal components, take the signs as codes and
    turn the components towards them, again and again. Short vectors get several rotations.
    """
    mean = sample.mean(0)
    x = sample - mean
    axes = np.linalg.eigh(x.T @ x)[1][:, ::-1][:, :128]
    x, size, pick, found = x @ axes, axes.shape[1], np.random.default_rng(0), []
    for _ in range(-(-128 // size)):
        turn = np.linalg.qr(pick.normal(size=(size, size)))[0]
        for _ in range(ROTATIONS):
            u, _, v = np.linalg.svd(np.where(x @ turn > 0, 1.0, -1.0).T @ x)
            turn = (u @ v).T
        found.append(axes @ turn)
    return mean, np.hstack(found)[:, :128]


def _words(bits: np.ndarray) -> np.ndarray:
    """Rows of 64 bits as signed longs, the first bit highest."""
    return np.packbits(bits, axis=1).view(">i8").astype(np.int64).ravel()


def block_width(rows: int) -> int:
    """Bits of a table's key, for so many rows."""
    return 16 if rows < WIDE_FROM else 21


def binary_codes(x: np.ndarray, mean: np.ndarray, turn: np.ndarray, width: int) -> list[np.ndarray]:
    """For both words of each code: the word, and masks of the least and second least certain bit of each block."""
    y, out = (x - mean) @ turn, []
    for word in (y[:, :64], y[:, 64:]):
        masks = np.zeros((2, *word.shape), bool)
        for start in range(0, 64 - width + 1, width):
            weak = np.argsort(np.abs(word[:, start:start + width]), axis=1)[:, :2].T + start
            for mask, at in zip(masks, weak):
                mask[np.arange(len(x)), at] = True
        out += [_words(word > 0), _words(masks[0]), _words(masks[1])]
    return out


def code_vectors(vectors: DataFrame, rows: int) -> DataFrame:
    """The binary code of every vector of ``(vec_id, label, embedding)``.

    The rotation is learnt from about ``SAMPLE`` vectors of the commonest length, those with the
    smallest hashed ids. Vectors of other lengths all share code 0, so they are compared by
    their cosines alone.
    """
    chosen = F.xxhash64("vec_id") / 2.0 ** 64 + 0.5 <= SAMPLE / max(rows, 1)
    sample = vectors.where(chosen).select("embedding").toArrow()["embedding"].combine_chunks()
    lengths = np.diff(sample.offsets.to_numpy())
    size = int(np.bincount(lengths).argmax()) if len(lengths) else 0
    own = sample.filter(pa.array(lengths == size)) if size else sample
    mean, turn = learn_rotations(unit(own.flatten().to_numpy().reshape(-1, size))) if size else (None, None)
    width = block_width(rows)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch.column("embedding").offsets.to_numpy())
            own = np.flatnonzero(lengths == size) if size else np.empty(0, np.int64)
            codes = np.zeros((6, batch.num_rows), np.int64)
            if len(own):
                x = batch.column("embedding").take(pa.array(own)).flatten().to_numpy().reshape(-1, size)
                codes[:, own] = binary_codes(unit(x), mean, turn, width)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(lengths.astype(np.int32)),
                                              *map(pa.array, codes)], [c.split()[0] for c in CODED.split(", ")])

    return vectors.mapInArrow(encode, CODED)


def near_codes(first: np.ndarray, second: np.ndarray, at: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which codes ``others`` differ from codes ``at`` in at most ``RADIUS`` bits."""
    apart = np.bitwise_count((first[at, None] ^ first[None, others]).view(np.uint64))
    return apart + np.bitwise_count((second[at, None] ^ second[None, others]).view(np.uint64)) <= RADIUS


def smallest_reached(near: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the smallest id that it reaches."""
    reached = ids.copy()
    while True:
        most = np.iinfo(ids.dtype).max
        found = np.minimum(reached, np.where(near, reached[None, :], most).min(1))
        if np.array_equal(found, reached):
            return found
        reached = found


def table_links(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the near codes of one key, about one for each code.

    Codes found near leave the search, so a dense group costs far less than all its pairs.
    """
    if len(first) <= BLOCK:
        everything = np.arange(len(first))
        reached = smallest_reached(near_codes(first, second, everything, everything), first)
        linked = reached != first
        return first[linked], reached[linked]
    left, found = np.arange(len(first)), []
    while len(left):
        start, waiting, left = left[0], [left[:1]], left[1:]
        while waiting and len(left):
            at = waiting.pop()
            near = near_codes(first, second, at[:64], left).any(0)
            found.append((left[near], start))
            waiting += [part for part in (at[64:], left[near]) if len(part)]
            left = left[~near]
    a = np.concatenate([ids for ids, _ in found]) if found else left
    b = np.repeat([start for _, start in found], [len(ids) for ids, _ in found]).astype(np.int64)
    return first[a], first[b]


def code_links(codes: DataFrame, rows: int) -> DataFrame:
    """``(a, b)`` links of first words whose connected groups hold all near codes of a label.

    Each block of bits is a table's key, as it is and with its one or two least certain bits
    turned. Of two vectors with a cosine of 0.98, at most 1 in 5,000 pairs shares no key.
    Copies of one vector share a code and enter once.
    """
    width, keys = block_width(rows), []
    for word in ("first", "second") if width > 16 else ("first",):
        value, a, b = F.col(word), F.col(f"{word}_a"), F.col(f"{word}_b")
        for start in range(0, 64 - width + 1, width):
            mask = F.lit((1 << width) - 1)
            for turned in (value, value.bitwiseXOR(a), value.bitwiseXOR(b), value.bitwiseXOR(a).bitwiseXOR(b)):
                block = F.shiftrightunsigned(turned, 64 - width - start).bitwiseAND(mask)
                keys.append(F.xxhash64("label", "size", F.lit(word), F.lit(start), block))
    distinct = codes.drop("vec_id").distinct()
    met = distinct.select(F.explode(F.array(*keys)).alias("key"), "first", "second")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = np.empty((3, 0), np.int64)
        for batch in batches:
            rows = np.hstack([waiting, [column.to_numpy() for column in batch.columns]])
            if not rows.shape[1]:
                continue
            last = int(np.searchsorted(rows[0], rows[0, -1]))  # its key may go on in the next batch
            yield _links_of_keys(rows[:, :last])
            waiting = _once(rows[:, last:])
        yield _links_of_keys(waiting)

    return met.repartition("key").sortWithinPartitions("key").mapInArrow(search, "a long, b long")


def _once(rows: np.ndarray) -> np.ndarray:
    """Columns of ``(key, first, second)`` in order, without repeats."""
    rows = rows[:, np.lexsort(rows[::-1])]
    new = np.append(True, (rows[:, 1:] != rows[:, :-1]).any(0)) if rows.shape[1] else slice(0)
    return rows[:, new]


def _links_of_keys(rows: np.ndarray) -> pa.RecordBatch:
    key, first, second = _once(rows)
    cuts = np.append(np.flatnonzero(np.append(True, key[1:] != key[:-1])), len(key)) if len(key) else np.zeros(1, int)
    found = [table_links(first[i:j], second[i:j]) for i, j in zip(cuts, cuts[1:]) if j - i > 1]
    a, b = (np.concatenate([pair[side] for pair in found]) if found else np.empty(0, np.int64) for side in (0, 1))
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def compare_block(rows: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """The links between two blocks of a group, or within one: each vector's number and the smallest id reached."""
    x, ids = unit(np.stack(rows["embedding"])), rows["vec_id"].to_numpy()
    near = x @ x.T >= cosine
    np.fill_diagonal(near, False)
    if rows["low"].iloc[0] != rows["high"].iloc[0]:
        near &= rows["part"].to_numpy()[:, None] != rows["part"].to_numpy()[None, :]
    links = near.sum(1)
    found = pd.DataFrame({"vec_id": ids, "links": links, "reached": smallest_reached(near, ids)})
    return found[links > 0]


def _dot(a: Column, b: Column) -> Column:
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def mark_cores(members: DataFrame, cosine: float, block: int) -> DataFrame:
    """Add ``core``, ``cores``, ``shells`` and ``least`` to the members of groups larger than ``block``.

    A core member lies within half the linking angle of the group's middle, so that any two of
    them are linked. ``cores`` and ``shells`` count the group's core and other members, and
    ``least`` is the smallest core id. The middle is the mean of one random block.
    """
    salted = members.withColumn("salt", F.pmod(F.xxhash64("vec_id"), F.ceil(F.col("n") / block)))
    every = F.explode(F.sequence(F.lit(0), F.ceil(F.col("n") / block) - 1)).alias("salt")  # a large group's row for each block

    def middle(rows: pd.DataFrame) -> pd.DataFrame:
        centre = unit(np.stack(rows["embedding"])).mean(0)
        return rows[[*GROUP, "n"]].head(1).assign(centre=[centre / max(np.linalg.norm(centre), 1e-300)])

    schema = "label string, size int, code_group long, n long, centre array<double>"
    centres = salted.where("salt = 0").select(*GROUP, "n", "embedding").groupBy(*GROUP).applyInPandas(middle, schema)
    near = _dot(F.col("embedding"), F.col("centre")) / F.sqrt(_dot(F.col("embedding"), F.col("embedding")))
    half = float(np.cos(np.arccos(cosine) / 2)) + 1e-9
    marked = salted.join(centres.select(*GROUP, "centre", every), [*GROUP, "salt"]).withColumn("core", near >= half).drop("centre")
    counts = marked.groupBy(*GROUP, "n").agg(F.count_if("core").alias("cores"), F.count_if(~F.col("core")).alias("shells"),
                                             F.min(F.when(F.col("core"), F.col("vec_id"))).alias("least"))
    return marked.join(counts.select(*GROUP, "cores", "shells", "least", every), [*GROUP, "salt"]).drop("salt")


def group_links(members: DataFrame, cosine: float = COSINE, block: int = BLOCK) -> DataFrame:
    """``(vec_id, links, reached)`` of the members ``(label, size, code_group, n, vec_id, embedding)`` of groups.

    A vector may have several rows, whose ``links`` add up; ``reached`` is the id of a vector
    that it is connected to. A group of ``n`` above ``block`` is cut into blocks, and each pair of
    blocks is compared by itself. Its core members are counted instead, and only compared with
    the others. So a group of copies costs no more than its size, even if it holds much of the table.
    """
    one = {"core": F.lit(False), "cores": F.lit(0).cast("long"), "shells": F.col("n"), "least": F.lit(None).cast("long")}
    large = mark_cores(members.where(F.col("n") > block), cosine, block)
    both = members.where(F.col("n") <= block).withColumns(one).unionByName(large)
    shells, cores = F.ceil(F.col("shells") / block), F.ceil(F.col("cores") / block)
    own = F.xxhash64(F.lit("part"), "vec_id")
    part = F.when(F.col("core"), shells + F.pmod(own, cores)).otherwise(F.pmod(own, shells))
    partners = F.sequence(F.lit(0).cast("long"), shells + F.when(F.col("core"), 0).otherwise(cores) - 1)
    met = both.where(F.col("shells") > 0).select(*GROUP, "vec_id", "embedding", part.alias("part"), F.explode(partners).alias("other"))
    met = met.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}).drop("other")
    compared = met.groupBy(*GROUP, "low", "high").applyInPandas(
        lambda rows: compare_block(rows, cosine), "vec_id long, links long, reached long")
    return compared.unionAll(large.where("core").select("vec_id", F.col("cores") - 1, "least"))


def near_duplicate_vectors(embeddings: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Link vectors of equal labels whose cosine is ``cosine`` (0.98 or more) or above.

    Returns ``(vec_id, n_links, component_id, kept)`` for every vector: how many others it is
    linked to, the smallest id that it reaches by links, and whether that is its own.

    Rows without a label, and vectors that are null, empty or zero or hold a null or non-finite
    entry have no links; neither do vectors of different lengths. Of rows that repeat an id, one
    is taken; a null id gives a row without a component. An empty table gives no rows, and
    other columns don't matter.
    """
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), "embedding")
    if not rows.groupBy("vec_id").count().where("count > 1").isEmpty():
        rows = rows.dropDuplicates(["vec_id"])
    usable = rows.where(comparable(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    n = usable.count()
    codes = settled(code_vectors(usable, n))
    groups = connected_components(code_links(codes, n))
    members = codes.join(groups, codes["first"] == groups["node"], "left").select(
        "vec_id", "label", "size", F.coalesce("component", "first").alias("code_group"))
    counts = members.groupBy(*GROUP).agg(F.count("*").alias("n")).where("n > 1")
    members = members.join(counts, GROUP).join(usable.select("vec_id", "embedding"), "vec_id")
    links = settled(group_links(members, cosine))
    reached = connected_components(links.select(F.col("vec_id").alias("a"), F.col("reached").alias("b")))
    linked = links.groupBy("vec_id").agg(F.sum("links").alias("n_links")).join(reached, F.col("vec_id") == F.col("node"))
    found = rows.select("vec_id").join(linked.select("vec_id", "n_links", "component"), "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                        (component == F.col("vec_id")).alias("kept"))


def vector_duplicates(spark, base_dir: str) -> DataFrame:
    """How many near copies every embedding has under its label, and which one stays."""
    return near_duplicate_vectors(table(spark, base_dir, "embeddings"))
