"""Documents joined by the Jaccard similarity of their word n-grams.

Bayesian candidate pruning: documents that agree in a band of MinHash values
are candidates. Their values are compared a few at a time; a pair is dropped as
soon as the probability that its similarity reaches the threshold, given the
matches so far, falls below a tolerance. What is left is verified on the full
sets of n-grams.

Documents with the same set of n-grams form one class and are compared once.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wageline.llm.batches import by_bytes, texts
from wageline.llm.links import Check, components, link_in_buckets
from wageline.session import run_dir
from wageline.sources.tables import read_table

#: Words of an n-gram, and the similarity from which two documents are linked.
NGRAM_WORDS, THRESHOLD = 5, 0.8
#: MinHash values, those that a band takes, and those compared before each look at the odds.
HASHES, BAND, LOOK = 96, 4, 16
#: Pairs are dropped when they reach the threshold with a smaller probability than this.
TOLERANCE = 1e-6

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _mix(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def ngrams(text: str, words: int = NGRAM_WORDS) -> np.ndarray:
    """Distinct 64-bit hashes of the text's n-grams of lower-case words, sorted.

    A text of fewer words is one n-gram; a text without words has none.
    """
    plain = " ".join(text.lower().split())
    if not plain:
        return np.array([], dtype=np.uint64)
    data = np.frombuffer(plain.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    powers = np.ones(len(data) + 1, dtype=np.uint64)
    powers[1:] = _BASE
    inverse = np.ones(len(data) + 1, dtype=np.uint64)
    inverse[1:] = _INVERSE
    powers, inverse = np.multiply.accumulate(powers), np.multiply.accumulate(inverse)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=sums[1:])
    spaces = np.flatnonzero(data == 32)
    starts, ends = np.r_[0, spaces + 1], np.r_[spaces, len(data)]
    n = max(1, len(starts) - words + 1)
    starts, ends = starts[:n], ends[-n:]
    return np.unique(_mix((sums[ends] - sums[starts]) * inverse[starts]))


def minhashes(sets: list[np.ndarray]) -> np.ndarray:
    """The low 16 bits of ``HASHES`` least values of each non-empty set, under as many orders."""
    whole = np.concatenate(sets)
    starts = np.cumsum([0, *(len(s) for s in sets[:-1])])
    low = (whole >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    high = whole.astype(np.uint32)
    out = np.empty((len(sets), HASHES), dtype=np.uint16)
    factors = _mix(np.arange(1, 2 * HASHES + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
    for k in range(HASHES):
        value = (high * factors[k]) ^ (low * factors[HASHES + k])
        value ^= value >> np.uint32(15)
        value *= np.uint32(0x2C1B3C6D)
        least = np.minimum.reduceat(value, starts)
        out[:, k] = (least * np.uint32(0x297A2D39)) >> np.uint32(16)
    return out


def least_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> list[int]:
    """Matches that a pair needs at each look to stay.

    With every similarity equally likely beforehand, m matches of n make it
    reach t with the probability that n + 1 draws at t succeed at most m times.
    """
    needed = []
    for n in range(LOOK, HASHES + 1, LOOK):
        reach, m = 0.0, -1
        while reach < tolerance:
            m += 1
            reach += math.comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        needed.append(m)
    return needed


def likely_pairs(table: pa.Table) -> Check:
    """Keeps the pairs that may still reach the threshold after all looks."""
    values = np.frombuffer(b"".join(table["minhash"].to_pylist()), dtype=np.uint16).reshape(-1, HASHES)
    needed = least_matches()

    def check(_: pa.Table, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        alive, matches = np.arange(len(i)), np.zeros(len(i), dtype=np.int64)
        for look, least in enumerate(needed):
            part = slice(look * LOOK, (look + 1) * LOOK)
            matches = matches + (values[i[alive], part] == values[j[alive], part]).sum(axis=1)
            alive, matches = alive[matches >= least], matches[matches >= least]
        good = np.zeros(len(i), dtype=bool)
        good[alive] = True
        return good

    return check


def similar_pairs(table: pa.Table) -> Check:
    """Keeps the likely pairs whose n-gram sets reach the threshold exactly."""
    likely = likely_pairs(table)
    sets = [np.frombuffer(b, dtype=np.uint64) for b in table["ngrams"].to_pylist()]
    lengths = np.array([len(s) for s in sets])
    numbers = np.split(np.unique(np.concatenate(sets), return_inverse=True)[1], np.cumsum(lengths)[:-1])
    marked = np.zeros(int(lengths.sum()), dtype=bool)

    def check(rows: pa.Table, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        good = likely(rows, i, j)
        order = np.flatnonzero(good)
        order = order[np.argsort(i[order], kind="stable")]
        last = -1
        for pair in order.tolist():
            a, b = int(i[pair]), int(j[pair])
            if a != last:
                if last >= 0:
                    marked[numbers[last]] = False
                marked[numbers[a]] = True
                last = a
            common = int(np.count_nonzero(marked[numbers[b]]))
            good[pair] = common >= THRESHOLD * (lengths[a] + lengths[b] - common) - 1e-9
        if last >= 0:
            marked[numbers[last]] = False
        return good

    return check


def _fingerprints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_bytes(batches, "text"):
        sets = [ngrams(t) for t in texts(batch, "text")]
        full = [s for s in sets if len(s)]
        values = iter(minhashes(full)) if full else iter(())
        # A set's own hash: the sum of its members, spread again.
        own = [int(_mix(s.sum(keepdims=True) + np.uint64(len(s))).view(np.int64)[0]) if len(s) else None
               for s in sets]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_hash"), pa.array(own, pa.int64()),
             pa.array([next(values).tobytes() if len(s) else None for s in sets], pa.binary())],
            names=["doc_id", "text_hash", "id", "minhash"])


def _with_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_bytes(batches, "text"):
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("id", "component", "weight", "minhash")),
             pa.array([ngrams(t).tobytes() for t in texts(batch, "text")], pa.binary())],
            names=["id", "component", "weight", "minhash", "ngrams"])


def similar_documents(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, text_hash, class_id, n_links, kept.

    Two documents are linked if their sets of five-word n-grams reach a
    similarity of 0.8. ``n_links`` counts the other documents linked directly,
    ``class_id`` is the least doc_id that can be reached by links, and ``kept``
    marks it. Null and empty texts link with nothing. Repeated rows link with
    each other like any copies; of several rows with the least doc_id all are
    marked. Only doc_id (a bigint) and text are read.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "near_texts")
    rows = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    rows.mapInArrow(_fingerprints, "doc_id long, text_hash long, id long, minhash binary") \
        .write.parquet(f"{folder}/fingerprints")
    prints = spark.read.parquet(f"{folder}/fingerprints")

    # One row per distinct set of n-grams; copies meet partly before the shuffle.
    (prints.where("id is not null").groupBy("id")
     .agg(F.count(F.lit(1)).alias("weight"), F.min("doc_id").alias("first_id"),
          F.min("text_hash").alias("text_hash"), F.first("minhash").alias("minhash"))
     .write.parquet(f"{folder}/classes"))
    classes = spark.read.parquet(f"{folder}/classes")

    bands = F.transform(F.sequence(F.lit(0), F.lit(HASHES // BAND - 1)),
                        lambda b: F.xxhash64(b, F.substring("minhash", b * 2 * BAND + 1, F.lit(2 * BAND))))
    keys = classes.select("id", F.explode(bands).alias("band"))
    shared = keys.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band")
    candidates = keys.join(shared, "band").join(classes.select("id", "weight", "minhash"), "id")
    near = components(link_in_buckets(candidates, ["band"], likely_pairs))

    # Exact links within groups of likely pairs. One document stands for its class.
    members = classes.join(near, "id")
    chosen = members.select("id", "component", "weight", "minhash", "text_hash")
    text_rows = rows.join(chosen, "text_hash").dropDuplicates(["id"]) \
        .select("id", "component", "weight", "minhash", "text")
    full = text_rows.mapInArrow(
        _with_ngrams, "id long, component long, weight long, minhash binary, ngrams binary")
    link_in_buckets(full, ["component"], similar_pairs, row_bytes=F.length("ngrams")).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    groups = components(links)
    counts = links.groupBy("id").agg(F.sum("n_links").alias("links"))
    linked = classes.select("id", "weight", "first_id").join(groups, "id", "left").join(counts, "id", "left") \
        .withColumn("component", F.coalesce("component", "id"))
    least = linked.groupBy("component").agg(F.min("first_id").alias("class_id"))
    by_class = linked.join(least, "component").select(
        "id", "class_id", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return prints.join(by_class, "id", "left").select(
        "doc_id", "text_hash", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("class_id", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"))


def one_of_each(documents: DataFrame) -> DataFrame:
    """The documents without near copies: of each linked group the row with the least doc_id.

    Rows equal in doc_id and text count once. Null and empty texts all stay.
    """
    kept = similar_documents(documents).where("kept")
    # Of rows that share the group's least doc_id but not their text, one; unnumbered texts stay apart.
    one = kept.groupBy("class_id", "doc_id", F.when(F.isnull("doc_id"), F.col("text_hash"))) \
        .agg(F.min("text_hash").alias("text_hash")).select("doc_id", "text_hash")
    # One key for the join and the repeated rows, so that texts are shuffled once.
    key = F.xxhash64(F.isnull("doc_id"), "doc_id", "text_hash").alias("key")
    packed = documents.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))
    return packed.select("row", key).join(one.select(key), "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def near_texts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies and its number of links."""
    return similar_documents(read_table(spark, folder, "documents")).drop("text_hash")
