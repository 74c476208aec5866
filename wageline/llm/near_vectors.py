"""Near copies among embedding vectors.

Euclidean p-stable hashing: random projections of the normalised vectors,
shifted and cut into cells of one width, bucket the vectors in several tables.
Pairs that share a bucket are checked by their exact cosine; within the groups
found so, every pair is checked, so that link counts miss nothing there.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wageline.llm.links import Check, components, link_in_buckets
from wageline.session import run_dir
from wageline.sources.tables import read_table

#: Cosine from which two vectors are linked.
THRESHOLD = 0.95
#: Width of a cell on each projection of a unit vector.
WIDTH = 1.5
#: Chance that a pair just at the threshold shares no bucket.
MISSED = 1e-5
#: Unrelated vectors that may share a bucket with a vector, on average.
STRANGERS = 100


def same_cell(distance: float, width: float = WIDTH) -> float:
    """Probability that one projection puts two points at this distance into the same cell."""
    r = width / distance
    return math.erf(r / math.sqrt(2)) - math.sqrt(2 / math.pi) / r * (1 - math.exp(-r * r / 2))


def tables_for(n: int) -> tuple[int, int]:
    """Projections per table and number of tables for ``n`` vectors."""
    near, far = same_cell(math.sqrt(2 - 2 * THRESHOLD)), same_cell(math.sqrt(2))
    projections = max(4, math.ceil(math.log(max(1.0, n / STRANGERS)) / -math.log(far)))
    return projections, math.ceil(math.log(MISSED) / math.log1p(-near ** projections))


def _matrix(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors in double precision, short ones filled up with zeros, and their lengths."""
    rows = [np.asarray(v, dtype=np.float64) for v in column.to_numpy(zero_copy_only=False)]
    lengths = np.array([len(v) for v in rows])
    out = np.zeros((len(rows), int(lengths.max(initial=0))))
    for row, values in zip(out, rows):
        row[:len(values)] = values / np.abs(values).max()
    return out / np.linalg.norm(out, axis=1, keepdims=True), lengths


def _bucketer(projections: int, tables: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 2048):
                batch = whole.slice(at, 2048)
                unit, lengths = _matrix(batch.column("embedding"))
                random = np.random.default_rng(7)  # rows of the draw belong to dimensions, so lengths don't matter
                shift = random.uniform(0, WIDTH, projections * tables)
                factor = random.integers(1, 1 << 62, projections, dtype=np.int64) | 1
                axes = np.stack([np.random.default_rng([11, d]).normal(size=projections * tables)
                                 for d in range(unit.shape[1])])
                cells = np.floor((unit @ axes + shift) / WIDTH).astype(np.int64)
                keys = (cells.reshape(-1, tables, projections) * factor).sum(axis=2) * 31 + lengths[:, None]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(list(keys), pa.list_(pa.int64()))], names=["id", "cells"])
    return run


def close_pairs(table: pa.Table) -> Check:
    """Keeps the pairs whose cosine reaches the threshold."""
    unit, lengths = _matrix(table["embedding"])

    def check(_: pa.Table, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        good = np.zeros(len(i), dtype=bool)
        for at in range(0, len(i), 1 << 14):
            a, b = i[at:at + (1 << 14)], j[at:at + (1 << 14)]
            good[at:at + (1 << 14)] = (np.einsum("ij,ij->i", unit[a], unit[b]) >= THRESHOLD) \
                & (lengths[a] == lengths[b])
        return good

    return check


def similar_vectors(embeddings: DataFrame) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    Vectors are linked from a cosine of 0.95 on. ``n_links`` counts the other
    vectors linked directly, ``component_id`` is the least vec_id that links
    reach and ``kept`` marks it. Null, empty and zero vectors, and those with a
    null or non-finite component, link with nothing. Repeated rows link with
    each other like any equal vectors. Only vec_id (a bigint) and embedding are read.
    """
    spark = embeddings.sparkSession
    folder = run_dir(spark, "near_vectors")
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce((F.size("embedding") > 0) & ~odd & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = embeddings.select("vec_id", "embedding", F.when(usable, F.xxhash64("embedding")).alias("id"))

    # Equal vectors form one class and are compared once.
    (rows.where("id is not null").groupBy("id")
     .agg(F.count(F.lit(1)).alias("weight"), F.min("vec_id").alias("first_id"),
          F.first("embedding").alias("embedding"))
     .write.parquet(f"{folder}/classes"))
    classes = spark.read.parquet(f"{folder}/classes")
    projections, tables = tables_for(classes.count())
    cells = classes.select("id", "embedding").mapInArrow(
        _bucketer(projections, tables), "id long, cells array<long>")
    keys = cells.select("id", F.posexplode("cells").alias("table", "cell")) \
        .select("id", F.xxhash64("table", "cell").alias("bucket"))
    shared = keys.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    vectors = classes.select("id", "weight", "embedding")
    near = components(link_in_buckets(
        keys.join(shared, "bucket").join(vectors, "id"), ["bucket"], close_pairs))

    link_in_buckets(vectors.join(near, "id"), ["component"], close_pairs).write.parquet(f"{folder}/links")
    counts = spark.read.parquet(f"{folder}/links").groupBy("id").agg(F.sum("n_links").alias("links"))
    linked = classes.select("id", "weight", "first_id").join(near, "id", "left").join(counts, "id", "left") \
        .withColumn("component", F.coalesce("component", "id"))
    least = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_class = linked.join(least, "component").select(
        "id", "component_id", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    component_id = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", "id").join(by_class, "id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"))


def near_vectors_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its group of near copies and its number of links."""
    return similar_vectors(read_table(spark, folder, "embeddings"))
