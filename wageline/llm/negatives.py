"""Hard negatives: rows of another label that score almost as high with an anchor as its positives.

Scores are exact integer inner products by Four-Russians tables. For every
eight dimensions an anchor has a table of its sums over all 256 subsets.
Candidates are packed by bit planes: one byte says which of eight components
have a given bit set. A score is looked up plane by plane, highest first, and
doubled in between.

Anchors and candidates meet in blocks, so a task holds one block of each
whatever their number, and a block hands on no more than its best rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wageline.session import run_dir

#: Components are multiplied by this and rounded down.
SCALE = 256
#: Positives of an anchor, and negatives of each positive.
POSITIVES, NEGATIVES = 5, 5
#: A negative scores from this percentage of the positive's score up to all of it.
LEAST_PERCENT = 80
#: Rows in a block of candidates and in a block of anchors.
CANDIDATES, ANCHORS = 4096, 512
#: Bits of a component; scores of 2^20 dimensions then fit into 64 bits.
COMPONENT_BITS = 22

_BLOCK = "id binary, label binary, planes binary, top int, width int"


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Planes, highest first, of bytes [plane, eight dimensions, row]; the highest counts negatively."""
    bits = 1 + max(int(vectors.max(initial=0)), ~int(vectors.min(initial=0))).bit_length()
    if bits > COMPONENT_BITS:
        raise ValueError(f"a component of {bits} bits; scores are exact for up to {COMPONENT_BITS}")
    return np.stack([np.packbits((vectors >> b) & 1, axis=1, bitorder="little").T for b in range(bits - 1, -1, -1)])


def subset_sums(vectors: np.ndarray) -> np.ndarray:
    """For every eight dimensions the sums over all their subsets: [eight dimensions, subset, row]."""
    wide = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % 8))).T.reshape(-1, 8, len(vectors))
    sums = np.zeros((len(wide), 1, len(vectors)), dtype=np.int64)
    for d in range(8):
        sums = np.concatenate([sums, sums + wide[:, d, None]], axis=1)
    return sums


def scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products [candidate, anchor] of all pairs."""
    out = np.zeros((planes.shape[2], sums.shape[2]), dtype=np.int64)
    for at in range(0, len(out), 256):
        part = out[at:at + 256]
        for plane, of_plane in enumerate(planes[:, :, at:at + 256]):
            part *= 2
            for table, byte in zip(sums, of_plane):
                if plane:
                    part += table[byte]
                else:
                    part -= table[byte]
    return out


def _matrix(lists: pa.ChunkedArray, missing: int, width: int = 0) -> np.ndarray:
    """Lists of whole numbers as rows of one width."""
    lists = lists.to_numpy()
    out = np.full((len(lists), max(width, *map(len, lists))), missing, dtype=np.int64)
    for row, values in zip(out, lists):
        row[:len(values)] = values
    return out


def _packed(rows: int, *more: str) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Packs each ``rows`` rows of a task into one; ``more`` are lists of up to ``POSITIVES`` scores."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                held.append(batch.slice(at, rows))
                n += held[-1].num_rows
                if n >= rows:
                    yield pack(held)
                    held, n = [], 0
        if held:
            yield pack(held)

    def pack(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        planes = bit_planes(_matrix(table["vector"], 0))
        columns = {"id": table["id"].to_numpy().tobytes(), "label": table["label"].to_numpy().tobytes(),
                   "planes": planes.tobytes(), "top": len(planes), "width": planes.shape[1]}
        # A missing positive has a score that no negative is near.
        columns |= {c: _matrix(table[c], -1, POSITIVES).tobytes() for c in more}
        return pa.RecordBatch.from_arrays(
            [pa.array([c], pa.int32() if isinstance(c, int) else pa.binary()) for c in columns.values()], names=list(columns))

    return run


def _first(anchor: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of each anchor's ``k`` best rows: higher scores first, then smaller ids."""
    order = np.lexsort((ids, -score, anchor))
    ranked = anchor[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < k]


def _blocks(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, labels = (np.frombuffer(row[c], dtype=np.int64) for c in ("id", "label"))
    return ids, labels, np.frombuffer(row["planes"], dtype=np.uint8).reshape(row["top"], row["width"], len(ids))


def _vectors(planes: np.ndarray) -> np.ndarray:
    """The components that ``bit_planes`` packed."""
    out = np.zeros((planes.shape[2], planes.shape[1] * 8), dtype=np.int64)
    for number, plane in enumerate(planes):
        bits = np.unpackbits(plane.T, axis=1, bitorder="little").astype(np.int64)
        out = out * 2 + (bits if number else -bits)
    return out


def _best_of(choose: Callable) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Scores each block of candidates with its block of anchors and hands on what ``choose`` picks."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, sums = None, None
        for batch in batches:
            for at in range(batch.num_rows):
                row, = batch.slice(at, 1).to_pylist()
                anchors, anchor_labels, planes = _blocks(row["anchors"])
                if known != row["anchors"]:
                    known, sums = row["anchors"], subset_sums(_vectors(planes))
                ids, labels, packed = _blocks(row["candidates"])
                for anchor, place, position, score in choose(
                        scores(sums, packed), labels[:, None] == anchor_labels, ids[:, None] == anchors, ids, row):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchors[anchor]), pa.array(np.full(len(anchor), place, dtype=np.int32)),
                         pa.array(ids[position]), pa.array(score)], names=["anchor_id", "place", "id", "score"])
    return run


def _positives(found: np.ndarray, same_label: np.ndarray, itself: np.ndarray, ids: np.ndarray, row: dict) -> Iterator[tuple]:
    position, anchor = np.nonzero(same_label & ~itself)
    score = found[position, anchor]
    best = _first(anchor, score, ids[position], POSITIVES)
    yield anchor[best], 0, position[best], score[best]


def _negatives(found: np.ndarray, same_label: np.ndarray, itself: np.ndarray, ids: np.ndarray, row: dict) -> Iterator[tuple]:
    wanted = np.frombuffer(row["wanted"], dtype=np.int64).reshape(-1, POSITIVES)
    for place, target in enumerate(wanted.T, 1):
        # Nothing lies between a percentage of a negative score and that score.
        position, anchor = np.nonzero(~same_label & (100 * found >= LEAST_PERCENT * target) & (found <= target))
        score = found[position, anchor]
        best = _first(anchor, score, ids[position], NEGATIVES)
        yield anchor[best], place, position[best], score[best]


def hard_negatives(embeddings: DataFrame, anchors: Column) -> DataFrame:
    """For the rows that ``anchors`` marks, each positive with its hard negatives.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score. Scores are inner products of the vectors' components times
    ``SCALE``, rounded down. Positives are the ``POSITIVES`` best other rows of
    the anchor's label; negatives the ``NEGATIVES`` best rows of other labels
    that score no more than the positive and at least ``LEAST_PERCENT`` of it.
    Ties go to the smaller vec_id. An anchor without positives, and a positive
    without such negatives, has no row.

    Rows with a null vec_id, label, vector or component, or one that is not
    finite, take no part. Of rows that share a vec_id, the one with the least
    label, then vector, does. A shorter vector counts as filled up with zeros.
    Only vec_id, label and embedding (and what ``anchors`` reads of them) are used.
    """
    spark = embeddings.sparkSession
    folder = run_dir(spark, "negatives")
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    (embeddings.where("vec_id is not null and label is not null and embedding is not null").where(~odd)
     .groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
     .select("vec_id", "row.*")
     .select("vec_id", "label", "embedding", F.coalesce(anchors, F.lit(False)).alias("is_anchor"))
     .select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), "is_anchor",
             F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"))
     .write.parquet(f"{folder}/rows"))
    rows = spark.read.parquet(f"{folder}/rows")
    n, n_anchors = rows.agg(F.count(F.lit(1)), F.count_if("is_anchor")).first()

    tasks = min(n // CANDIDATES + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    candidates = (rows.select("id", "label", "vector").mapInArrow(_packed(CANDIDATES), _BLOCK)
                  .select(F.struct("*").alias("candidates")).repartition(tasks))

    def best(anchor_rows: DataFrame, choose: Callable, k: int, *more: str) -> DataFrame:
        """The ``k`` best rows of all blocks for each anchor and place."""
        name = f"{folder}/{choose.__name__}"
        (anchor_rows.repartition(n_anchors // ANCHORS + 1)
         .mapInArrow(_packed(ANCHORS, *more), ", ".join([_BLOCK, *(f"{c} binary" for c in more)]))
         .select(F.struct("id", "label", "planes", "top", "width").alias("anchors"), *more).write.parquet(name))
        # Every anchor is to meet every row; blocks bound what one task holds.
        pairs = candidates.crossJoin(spark.read.parquet(name))
        order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "id")
        return (pairs.mapInArrow(_best_of(choose), "anchor_id long, place int, id long, score long")
                .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))

    marked = rows.where("is_anchor").select("id", "label", "vector")
    best(marked, _positives, POSITIVES).write.parquet(f"{folder}/positives")
    positives = spark.read.parquet(f"{folder}/positives").select(
        "anchor_id", F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    targets = positives.groupBy(F.col("anchor_id").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct("place", "positive_score")))["positive_score"].alias("wanted"))
    found = best(marked.join(targets, "id"), _negatives, NEGATIVES, "wanted").select(
        "anchor_id", "place", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    return positives.join(found, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
