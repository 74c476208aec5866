"""Links between rows that meet in buckets, and the groups those links join.

A bucket may hold any share of all rows. Its rows are dealt into blocks, and
every pair of blocks is one unit of work, so no task sees a whole bucket. Blocks
are bounded by rows and by bytes, so long rows make more of them. A unit
does not return its pairs: it returns how many links each row has in it and
enough of them to keep linked rows joined, which is never more than its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wageline.session import shared_dir

#: Rows of a bucket that one side of a unit of work holds, and their bytes, about.
BLOCK_ROWS, BLOCK_BYTES = 1024, 2 << 20
#: Rows and bytes that a task compares at once (whole units), and pairs that it checks at once.
STEP_ROWS, STEP_BYTES, STEP_PAIRS = 8192, 4 << 20, 1 << 17

#: Gets a table of rows and two arrays of positions; says which of these pairs are links.
Check = Callable[[pa.Table, np.ndarray, np.ndarray], np.ndarray]


def link_in_buckets(rows: DataFrame, bucket: list[str], prepare: Callable[[pa.Table], Check], *,
                    row_bytes: Column | None = None) -> DataFrame:
    """Links among the rows of each bucket, as (id, other, n_links) rows.

    ``rows`` has a bigint ``id``, unique within a bucket, a bigint ``weight``
    and what the check needs; ``prepare`` turns a table of such rows into the
    check of its pairs. ``row_bytes`` is the size of a row where sizes differ
    much. ``other`` is a row that ``id`` is linked with, directly
    or through others; ``n_links`` adds up the weights of rows linked directly.
    A row may come back several times; callers sum up and join.
    """
    rows = rows.withColumn("_size", (F.lit(0) if row_bytes is None else row_bytes).cast("long"))
    sizes = rows.groupBy(*bucket).agg(F.count(F.lit(1)).alias("_n"), F.sum("_size").alias("_sum")).where("_n > 1")
    dealt = (rows.join(sizes, bucket)
             .withColumn("_blocks", F.greatest(F.ceil(F.col("_n") / BLOCK_ROWS), F.ceil(F.col("_sum") / BLOCK_BYTES)).cast("int"))
             .withColumn("_block", F.pmod(F.xxhash64("id"), F.col("_blocks")).cast("int")))
    # A block meets itself and every other block once, in the unit of the two numbers.
    units = (dealt.withColumn("_with", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
             .withColumn("_unit", F.xxhash64(*bucket, F.least("_block", "_with"), F.greatest("_block", "_with")))
             .withColumn("_across", F.expr("_block != _with").cast("int"))
             .drop("_with", "_blocks", "_n", "_sum", *bucket))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_units(batches):
            yield from _links(table, prepare(table)).to_batches()

    return (units.repartition("_unit").sortWithinPartitions("_unit")
            .mapInArrow(run, "id long, other long, n_links long"))


def _whole_units(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of about ``STEP_ROWS`` rows or ``STEP_BYTES`` bytes that end where a unit ends."""
    held: list[pa.RecordBatch] = []
    rows = size = 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        size += pc.sum(batch.column("_size")).as_py() or 0
        if rows >= STEP_ROWS or size >= STEP_BYTES:
            table = pa.Table.from_batches(held).combine_chunks()
            unit, sizes = table["_unit"].to_numpy(), np.cumsum(table["_size"].to_numpy())
            cuts = np.flatnonzero(unit[1:] != unit[:-1]) + 1
            start = 0
            for cut in cuts.tolist():
                full = sizes[cut - 1] - (sizes[start - 1] if start else 0) >= STEP_BYTES
                if full or cut - start >= STEP_ROWS or cut == cuts[-1]:
                    yield table.slice(start, cut - start).combine_chunks()
                    start = cut
            held = table.slice(start).to_batches()
            rows, size = len(unit) - start, int(sizes[-1] - (sizes[start - 1] if start else 0))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _links(table: pa.Table, check: Check) -> pa.Table:
    unit, block = table["_unit"].to_numpy(), table["_block"].to_numpy()
    ids, weight = table["id"].to_numpy(), table["weight"].to_numpy()
    # Between two blocks only pairs across them count; each block's own pairs have their own unit.
    across = table["_across"].to_numpy() > 0
    n_links, root = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
    held_i, held_j, held = [], [], 0

    def settle() -> np.ndarray:
        """Counts the links among the pairs held and joins their rows; the pairs are then done with."""
        i, j = np.concatenate(held_i), np.concatenate(held_j)
        good = check(table, i, j)
        i, j = i[good], j[good]
        np.add.at(n_links, i, weight[j])
        np.add.at(n_links, j, weight[i])
        return _joined(root, i, j)

    for step in range(1, len(unit)):
        i = np.flatnonzero(unit[step:] == unit[:-step])
        if not len(i):
            break
        j = i + step
        fits = ~across[i] | (block[i] != block[j])
        held_i.append(i[fits])
        held_j.append(j[fits])
        held += len(held_i[-1])
        if held >= STEP_PAIRS:
            root = settle()
            held_i, held_j, held = [], [], 0
    if held:
        root = settle()
    least = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(least, root, ids)
    linked = n_links > 0
    return pa.table({"id": ids[linked], "other": least[root][linked], "n_links": n_links[linked]})


def _joined(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The least position that each position is joined with, by ``root`` so far and by more pairs."""
    while True:
        low = np.minimum(root[i], root[j])
        after = root.copy()
        for side in (i, j):
            np.minimum.at(after, side, low)
            np.minimum.at(after, root[side], low)
        after = after[after]
        if np.array_equal(after, root):
            return root
        root = after


def components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id in ``edges`` (id, other): the least id it is joined with.

    Alternates two steps until nothing changes: every id points its larger
    neighbours, then its smaller ones, to the least id it knows. Each round is
    kept in the shared folder, so lost executors cost no more than one round.
    """
    shared_dir(edges.sparkSession)
    pairs = edges.select("id", "other").where("id != other")
    # High points to low from here on.
    pairs = pairs.select(F.greatest("id", "other").alias("id"), F.least("id", "other").alias("other")) \
        .distinct().checkpoint()
    known = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("other").alias("id"), F.col("id").alias("other")))
        least = both.groupBy("id").agg(F.min("other").alias("m")).select("id", F.least("id", "m").alias("m"))
        # Larger neighbours move to the least one.
        moved = both.where("other > id").join(least, "id").select(F.col("other").alias("id"), F.col("m").alias("other"))
        least = moved.groupBy("id").agg(F.min("other").alias("m"))
        # Smaller neighbours, and the id itself, move to the least of them.
        joined = moved.join(least, "id")
        pairs = (joined.select(F.col("other").alias("id"), F.col("m").alias("other"))
                 .unionByName(least.select("id", F.col("m").alias("other")))
                 .where("id != other").distinct().checkpoint())
        state = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("id", "other").cast("decimal(38,0)"))).first()
        if state == known:
            break
        known = state
    roots = pairs.select(F.col("other").alias("id")).distinct().select("id", F.col("id").alias("component"))
    return pairs.select("id", F.col("other").alias("component")).unionByName(roots)
