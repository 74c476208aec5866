"""How far the sources of a language use its words differently.

Every group (one source of one language) has a share of each term that enough
documents of the language hold. For each unordered pair of groups one task
co-groups their sorted (term id, share) arrays: it gallops through the longer
one to find the terms of the shorter, and prices terms that both have, that
one has and, by their number, that neither has. The price is the same both ways.

A language's terms are dealt into slices of bounded size, and a pair has one
task for each slice, so no task holds a whole vocabulary.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wageline.session import run_dir
from wageline.sources.tables import read_table

#: Documents of its language that a term must be in.
LEAST_DOCUMENTS = 10
#: Shares are whole numbers of this many parts, and every count has this much added.
PARTS, ADDED = 1_000_000_000, 2
#: Terms listed for each group.
TOP_TERMS = 10
#: (group, term) counts in a slice, about.
SLICE_ROWS = 1 << 16
#: Distinct (group, term) pairs that a task counts before it hands them on.
HELD_TERMS = 400_000
#: Bytes of a text that are split into terms at once.
STEP_BYTES = 1 << 20

#: Lower-cases A to Z and turns every ASCII character but letters into a space.
_LETTERS = bytes(c if c >= 0x80 or chr(c).isalpha() else 32 for c in bytes(range(256)).lower())


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in steps: runs of letters and of characters beyond ASCII."""
    plain, start = text.translate(_LETTERS), 0
    while start < len(plain):
        end = plain.find(b" ", start + STEP_BYTES)
        end = len(plain) if end < 0 else end
        yield plain[start:end].split()
        start = end


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, term, count, documents), and one row with a null term for each group."""
    counts: dict = defaultdict(lambda: defaultdict(int))
    holders: dict = defaultdict(lambda: defaultdict(int))

    def hand_on() -> pa.RecordBatch:
        rows = [(*group, term, n, holders[group][term]) for group, found in counts.items() for term, n in found.items()]
        rows += [(*group, None, 0, 0) for group in counts]
        counts.clear()
        holders.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()))],
            names=["lang", "source", "term", "n", "documents"])

    for batch in batches:
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
            count, held, seen = counts[lang, source], holders[lang, source], set()
            for terms in terms_of(text):
                for term in terms:
                    count[term] += 1
                seen.update(terms)
            for term in seen:
                held[term] += 1
            if sum(map(len, counts.values())) > HELD_TERMS:
                yield hand_on()
    if counts:
        yield hand_on()


def share(count: Column, total: Column, terms: Column) -> Column:
    """A term's share of its group in parts, exact for any count."""
    wide = lambda c: c.cast("decimal(20,0)")
    # Without terms no share is used, and the sum below would be 0.
    return F.call_function("div", wide(count + ADDED) * F.lit(PARTS), wide(F.greatest(total + ADDED * terms, F.lit(1)))) + 1


def _positions(ids: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Where each of the sorted ``ids`` would stand in the sorted ``among``.

    Gallops: from where the last ids stood, a window doubles until it reaches
    past the next ones, and only that window is searched.
    """
    out, at = np.empty(len(ids), dtype=np.int64), 0
    for start in range(0, len(ids), 64):
        part, reach = ids[start:start + 64], 64
        while at + reach < len(among) and among[at + reach] < part[-1]:
            reach *= 2
        out[start:start + 64] = at + np.searchsorted(among[at:at + reach + 1], part)
        at = int(out[min(start + 64, len(ids)) - 1])
    return out


def _price(p: np.ndarray, q: np.ndarray | int) -> int:
    return int(((p - q) ** 2 // (p + q)).sum())


def price_pair(a: tuple[np.ndarray, np.ndarray, int], b: tuple[np.ndarray, np.ndarray, int]) -> tuple[int, int]:
    """Summed price of the terms that either side has, and their number.

    A side is its sorted term ids, their shares and the share of an absent term.
    """
    (few, p, p_absent), (many, q, q_absent) = sorted((a, b), key=lambda side: len(side[0]))
    at = _positions(few, many)
    both = at < len(many)
    both[both] = many[at[both]] == few[both]
    alone = np.ones(len(many), dtype=bool)
    alone[at[both]] = False
    price = _price(p[both], q[at[both]]) + _price(p[~both], q_absent) + _price(q[alone], p_absent)
    return price, len(many) + int((~both).sum())


def _pair_task(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
    """One slice of one pair; a side without terms there has no row."""
    def side(table: pa.Table, absent: int) -> tuple[np.ndarray, np.ndarray, int]:
        terms = table["terms"].combine_chunks().flatten()
        return tuple(terms.field(i).to_numpy() for i in (0, 1)) + (absent,)

    lang, a, b, _, p_absent, q_absent = (k.as_py() for k in key)
    value, present = price_pair(side(left, p_absent), side(right, q_absent))
    return pa.table({"lang": [lang], "a": [a], "b": [b], "value": [value], "present": [present]})


def source_divergence(documents: DataFrame) -> DataFrame:
    """Each source's distance from every other source of its language, and the terms it overuses most.

    Returns lang, source, part, item, value, rank. Part ``pair`` has the other
    sources of the language by falling distance, part ``term`` the terms whose
    share in the source exceeds their share in the whole language, at most
    ``TOP_TERMS`` of them. With p and q the two shares, a term's distance is
    (p - q)^2 / (p + q), rounded down. Ties go to the smaller item.

    Null text, lang and source count as empty, so a null source is one source
    with the empty one. Repeated rows count as often as they occur. A group
    without terms is still compared; a language without kept terms has
    distances of 0. Only lang, source and text are read.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "divergence")
    empty = F.lit("")
    rows = documents.select(F.coalesce("lang", empty).alias("lang"), F.coalesce("source", empty).alias("source"),
                            F.coalesce("text", empty).cast("binary").alias("text"))
    # All counts of a language's term meet in one place, where its documents are added up as well.
    of_term = Window.partitionBy("lang", "term")
    (rows.mapInArrow(_count_terms, "lang string, source string, term binary, n long, documents long")
     .repartition("lang", "term")
     .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
     .withColumn("in_lang", F.sum("n").over(of_term))
     .withColumn("documents", F.sum("documents").over(of_term))
     .where(F.isnull("term") | (F.col("documents") >= LEAST_DOCUMENTS))
     .drop("documents").write.parquet(f"{folder}/counts"))
    counts = spark.read.parquet(f"{folder}/counts")

    # One small row per group; written, so that joins know its size.
    langs = counts.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_distinct("term").alias("terms"),
                                       F.ceil(F.count("term") / SLICE_ROWS).alias("slices"))
    (counts.groupBy("lang", "source").agg(F.sum("n").alias("total")).join(langs, "lang")
     .withColumn("absent", share(F.lit(0), F.col("total"), F.col("terms")))
     .write.parquet(f"{folder}/groups"))
    groups = spark.read.parquet(f"{folder}/groups")
    shares = (counts.where("term is not null").join(groups, ["lang", "source"])
              .withColumn("p", share(F.col("n"), F.col("total"), F.col("terms"))))

    overused = (shares.withColumn("q", share(F.col("in_lang"), F.col("lang_total"), F.col("terms"))).where("p > q")
                .select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"),
                        F.expr("(p - q) * (p - q) div (p + q)").alias("value")))

    # A term's id is its rank in its slice.
    slice_of = F.pmod(F.xxhash64("term"), F.col("slices")).alias("slice")
    arrays = (shares.select("lang", "source", "term", "p", slice_of)
              .withColumn("id", F.dense_rank().over(Window.partitionBy("lang", "slice").orderBy("term")))
              .groupBy("lang", "slice", "source").agg(F.sort_array(F.collect_list(F.struct("id", "p"))).alias("terms")))
    arrays.write.parquet(f"{folder}/arrays")
    arrays = spark.read.parquet(f"{folder}/arrays")
    one = groups.select("lang", "terms", F.col("source").alias("a"), F.col("absent").alias("a_absent"))
    other = groups.select("lang", F.col("source").alias("b"), F.col("absent").alias("b_absent"))
    pairs = one.join(other, "lang").where("a < b")
    key = ["lang", "a", "b", "slice", "a_absent", "b_absent"]
    arrays = arrays.withColumnRenamed("terms", "shares")
    tasks = [pairs.join(arrays.withColumnRenamed("source", side), ["lang", side]).select(*key, "shares")
             .toDF(*key, "terms").groupBy(*key) for side in ("a", "b")]
    priced = (tasks[0].cogroup(tasks[1])
              .applyInArrow(_pair_task, "lang string, a string, b string, value long, present long")
              .groupBy("lang", "a", "b").agg(F.sum("value").alias("value"), F.sum("present").alias("present")))
    # Terms that neither has all cost the same.
    distance = F.expr("coalesce(value, 0) + (terms - coalesce(present, 0)) "
                      "* ((a_absent - b_absent) * (a_absent - b_absent) div (a_absent + b_absent))").alias("value")
    distances = pairs.join(priced, ["lang", "a", "b"], "left").select("lang", "a", "b", distance)
    both_ways = (distances.withColumn("way", F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
                                                               F.struct(F.col("b").alias("source"), F.col("a").alias("item")))))
                 .select("lang", "way.source", F.lit("pair").alias("part"), "way.item", "value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return both_ways.select("*", rank).unionByName(overused.select("*", rank).where(F.col("rank") <= TOP_TERMS))


def source_divergence_query(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between the sources of every language, and each source's overused terms."""
    return source_divergence(read_table(spark, folder, "documents"))


SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents),
words AS (
  SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
kept AS (SELECT lang, term FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 10),
v AS (SELECT lang, count(term)::HUGEINT AS v FROM (SELECT DISTINCT lang FROM docs) LEFT JOIN kept USING (lang) GROUP BY lang),
counts AS (SELECT lang, source, term, count(*)::HUGEINT AS n FROM words JOIN kept USING (lang, term) GROUP BY ALL),
groups AS (SELECT DISTINCT lang, source FROM docs),
totals AS (SELECT lang, source, coalesce(sum(n), 0)::HUGEINT AS total FROM groups LEFT JOIN counts USING (lang, source) GROUP BY ALL),
shares AS (
  SELECT lang, source, term, coalesce(n, 0) AS n, 1 + 1000000000 * (coalesce(n, 0) + 2) // (total + 2 * v) AS p
  FROM totals JOIN kept USING (lang) JOIN v USING (lang) LEFT JOIN counts USING (lang, source, term)),
of_lang AS (
  SELECT lang, term, 1 + 1000000000 * (sum(n) + 2)::HUGEINT // (sum(sum(n)) OVER (PARTITION BY lang) + 2 * any_value(v))::HUGEINT AS q
  FROM counts JOIN v USING (lang) GROUP BY lang, term),
pairs AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
         coalesce(sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)), 0)::BIGINT AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
  LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
  GROUP BY ALL),
terms AS (
  SELECT lang, source, 'term' AS part, term AS item, ((p - q) * (p - q) // (p + q))::BIGINT AS value
  FROM shares JOIN of_lang USING (lang, term) WHERE n > 0 AND p > q)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM (SELECT * FROM pairs UNION ALL SELECT * FROM terms) QUALIFY part = 'pair' OR rank <= 10
"""
