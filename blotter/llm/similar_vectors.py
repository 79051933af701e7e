"""Near-duplicate embeddings: every vector is compared with every other one, two shards at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.components import connected_components
from blotter.session import materialize

#: Numbers in one shard's vectors (12 MB), which bound a task's memory, and the least number of shards.
SHARD_VALUES = 1_500_000
SHARDS = 8
#: Cosines computed at a time.
CELLS = 4_000_000


def _packed(table: pa.Table) -> pa.Table:
    """One row that holds a shard's vectors."""
    table = table.sort_by("id")
    return pa.table({
        "size": table["size"][:1], "shard": table["shard"][:1],
        "ids": pa.array([np.array(table["id"]).astype(np.int64).tobytes()], pa.binary()),
        "copies": pa.array([np.array(table["copies"]).astype(np.int64).tobytes()], pa.binary()),
        "vectors": pa.array([np.asarray(pc.list_flatten(table["vector"])).tobytes()], pa.binary())})


def _unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, numbers of copies and vectors, scaled to a length of 1, of a packed shard."""
    names, copies = (np.frombuffer(table[c][0].as_buffer(), np.int64) for c in ("ids", "copies"))
    vectors = np.frombuffer(table["vectors"][0].as_buffer(), np.float64).reshape(len(names), -1)
    return names, copies, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class Forest:
    """Disjoint sets over a shard's vectors."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        while True:
            above = self.parent[nodes]
            if (above == nodes).all():
                return np.unique(nodes)
            self.parent[nodes] = self.parent[above]
            nodes = above


def hits(exact: np.ndarray, queries: np.ndarray, threshold: float) -> Iterator[tuple[int, np.ndarray]]:
    """The queries with a cosine of at least ``threshold`` to any vector, and those vectors; all have a length of 1.

    Single precision decides all pairs but those within its rounding error
    of the threshold, which are computed again in double precision.
    """
    single = exact.astype(np.float32).T
    error = (exact.shape[1] + 8) * float(np.finfo(np.float32).eps)
    step = max(1, CELLS // len(exact))
    for start in range(0, len(queries), step):
        cosines = queries[start:start + step].astype(np.float32) @ single
        for at in np.flatnonzero(cosines.max(axis=1) >= threshold - error):
            near = np.flatnonzero(cosines[at] >= threshold - error)
            sure = cosines[at, near] >= threshold + error
            if not sure.all():
                sure[~sure] = exact[near[~sure]] @ queries[start + at] >= threshold
            yield start + at, near[sure]


def _search(threshold: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({"id": pa.array([], pa.int64()), "links": pa.array([], pa.int64()),
                             "ends": pa.array([], pa.list_(pa.int64()))})
        names, copies, exact = _unpacked(left)
        within = left["shard"][0] == right["shard"][0]
        own, own_copies, queries = (names, copies, exact) if within else _unpacked(right)
        links, own_links = np.zeros(len(names), np.int64), np.zeros(len(own), np.int64)
        forest, ends = Forest(len(names)), {}
        for at, near in hits(exact, queries, threshold):
            if within:
                near = near[near != at]
            else:
                links[near] += own_copies[at]
            if len(near):
                own_links[at] = copies[near].sum()
                roots = forest.roots(near)
                forest.parent[roots] = roots[0]
                ends[at] = names[roots].tolist()
        linked, others = np.flatnonzero(own_links), np.flatnonzero(links)
        return pa.table({"id": pa.array(np.concatenate([own[linked], names[others]])),
                         "links": pa.array(np.concatenate([own_links[linked], links[others]])),
                         "ends": pa.array([ends[at] for at in linked] + [[]] * len(others), pa.list_(pa.int64()))})

    return run


def similar_vector_groups(vectors: DataFrame, threshold: float = 0.9, id_col: str = "vec_id",
                          vector_col: str = "embedding") -> DataFrame:
    """How many vectors each one is linked with, and the group it belongs to.

    Vectors are linked where their cosine, in double precision, is at least
    ``threshold``.  Equal vectors are searched once and count each.  A task
    reports all of a vector's links as a number, and of the links themselves
    only those that connect groups of its shard, so a group of thousands
    gives as many rows and not as many pairs.

    Returns ``id_col``, ``n_links``, ``component_id`` (smallest id of the
    group) and ``kept``.  Null, empty and zero vectors, and those with null or
    non-finite components, link with nothing; vectors of different lengths
    don't either.
    """
    value = F.col("vector")
    sound = value.isNotNull() & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    named = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = sound & F.exists(value, lambda x: x != 0) & F.col("id").isNotNull()
    named = named.withColumn("class", F.when(usable, F.sha2(F.to_json(F.struct("vector")), 256)))
    classes = materialize(named.where(F.col("class").isNotNull()).groupBy("class").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")).withColumn(
        "size", F.size("vector")))
    values = classes.agg(F.sum("size")).first()[0] or 0
    shards = max(SHARDS, -(-values // SHARD_VALUES))
    kind = "size int, shard int, ids binary, copies binary, vectors binary"
    packed = materialize(classes.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")).groupBy(
        "size", "shard").applyInArrow(_packed, kind))
    # Every two shards of equally long vectors meet once, and each shard meets itself.
    left = packed.select("*", F.col("shard").alias("a"), F.explode(F.sequence("shard", F.lit(shards - 1))).alias("b"))
    right = packed.select("*", F.explode(F.sequence(F.lit(0), "shard")).alias("a"), F.col("shard").alias("b"))
    keys = ["size", "a", "b"]
    found = materialize(left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        _search(threshold), "id long, links long, ends array<long>"))
    components = connected_components(found.select("id", F.explode("ends").alias("end")))
    sums = found.groupBy("id").agg(F.sum("links").alias("links"))
    result = classes.select("class", "id", "copies").join(sums, "id", "left").join(
        components.withColumnRenamed("node", "id"), "id", "left").select(
        "class", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))
    return named.select("id", "class").join(result, "class", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept"))
