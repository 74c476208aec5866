"""Removal of long byte strings that occur more than once among all texts.

Suffixes are compared in suffix arrays, each built in two stages: only suffixes
that are smaller than their successors are sorted directly, a scan over the
buckets of first bytes induces the order of all others. Common prefixes of
neighbours then show which strings of ``WINDOW`` bytes recur.

One array cannot hold a corpus, so texts are cut into pieces such that equal
strings meet: a window belongs to the piece with the smallest hash among the
``ANCHOR``-byte strings in it, which equal windows share. Only pieces whose
anchor recurs, and that are not equal as a whole, reach a suffix array.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wageline.llm.batches import by_bytes
from wageline.session import run_dir
from wageline.sources.tables import read_table

#: Bytes of a string that must not recur, and of the strings that bring its copies together (a power of 2).
WINDOW, ANCHOR = 400, 64
#: Windows in a piece at most, and windows of a text that are cut at once.
PIECE, STEP = 400, 1 << 18
#: Bytes of pieces in one suffix array, about, and different pieces of one anchor that go into it.
ARRAY_BYTES, ARRAY_PIECES = 1 << 20, 1000

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    held = 1
    while held * 2 <= width:
        values = np.minimum(values[:-held], values[held:])
        held *= 2
    return np.minimum(values[:len(values) - (width - held)], values[width - held:])


def pieces_of(text: bytes) -> Iterator[tuple[int, bytes, int, int, bool]]:
    """(anchor, digest, start, windows, again) of each piece of a text.

    A piece has the windows that start at ``start`` and after, so its text is
    ``WINDOW`` - 1 bytes longer than that. ``again`` says that its anchor recurs
    within it; else all its windows differ.
    """
    for first in range(0, len(text) - WINDOW + 1, STEP):
        part = text[first:first + STEP + WINDOW - 1]
        hashes = (np.frombuffer(part, dtype=np.uint8).astype(np.uint64) + np.uint64(1)) * _FACTOR
        length = 1
        while length < ANCHOR:
            left = hashes[:-length]
            hashes = (left ^ (left >> np.uint64(31))) * _FACTOR + hashes[length:]
            length *= 2
        hashes = (hashes ^ (hashes >> np.uint64(32))) * _FACTOR
        hashes ^= hashes >> np.uint64(29)
        anchors = _least_in_windows(hashes, WINDOW - ANCHOR + 1)
        edges = [0, *(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist(), len(anchors)]
        for at, end in zip(edges, edges[1:]):
            for start in range(at, end, PIECE):
                stop = min(start + PIECE, end)
                again = np.count_nonzero(hashes[start:stop + WINDOW - ANCHOR] == anchors[start]) > 1
                digest = hashlib.blake2b(part[start:stop + WINDOW - 1], digest_size=16).digest()
                yield int(anchors[start].view(np.int64)), digest, first + start, stop - start, again


def suffix_array(text: bytes, depth: int = WINDOW) -> np.ndarray:
    """The positions of a text, sorted by at least the first ``depth`` bytes from there on."""
    letters = np.frombuffer(text, dtype=np.uint8)
    plain = text.decode("latin-1")  # one character per byte: sorts alike and faster
    # Smaller than the successor: a smaller letter, or the same and the successor is so itself.
    steps = np.diff(letters.astype(np.int16), append=-1)
    differs = np.where(steps != 0, np.arange(len(steps)), len(steps))
    rises = steps[np.minimum.accumulate(differs[::-1])[::-1]] > 0
    # Sorted by eight bytes at once; where these are the same, by all.
    direct = np.flatnonzero(rises)
    words = np.ndarray(len(text), dtype=">u8", buffer=text + bytes(8), strides=(1,))[direct].astype(np.uint64)
    by_word = np.argsort(words, kind="stable")
    direct, words = direct[by_word], words[by_word]
    cuts = np.flatnonzero(np.diff(words, prepend=~words[:1], append=~words[-1:]))
    ties = np.flatnonzero(np.diff(cuts) > 1)
    for at, end in zip(cuts[ties].tolist(), cuts[ties + 1].tolist()):
        direct[at:end] = sorted(direct[at:end].tolist(), key=lambda i: plain[i:i + depth])
    ends = np.searchsorted(letters[direct], np.arange(257))

    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[letters[-1]].append(np.array([len(letters) - 1]))
    order = []

    def induce(suffixes: np.ndarray) -> None:
        """Puts the larger predecessors of sorted suffixes into their buckets, in the same order."""
        order.append(suffixes)
        before = suffixes[suffixes > 0] - 1
        before = before[~rises[before]]
        if len(before):
            first = letters[before]
            by_letter = np.argsort(first, kind="stable")
            cuts = np.flatnonzero(np.diff(first[by_letter])) + 1
            for found in np.split(before[by_letter], cuts):
                induced[letters[found[0]]].append(found)

    for letter in range(256):
        bucket = induced[letter]
        while bucket:  # runs of one letter come back to their own bucket
            waiting = np.concatenate(bucket)
            bucket.clear()
            induce(waiting)
        induce(direct[ends[letter]:ends[letter + 1]])
    return np.concatenate(order)


def same_prefix(text: bytes, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the common prefix of two suffixes reaches ``WINDOW`` bytes, for each pair."""
    words = np.ndarray(len(text) - 7, dtype=np.uint64, buffer=text, strides=(1,))
    alive = np.arange(len(a))
    for at in [*range(0, WINDOW - 8, 8), WINDOW - 8]:
        alive = alive[words[a[alive] + at] == words[b[alive] + at]]
    out = np.zeros(len(a), dtype=bool)
    out[alive] = True
    return out


def repeated_windows(pieces: list[bytes], copies: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs (piece, from, to) of windows that occur more than once, where piece i occurs ``copies[i]`` times."""
    text = b"\0".join(pieces)
    lengths = np.array([len(p) for p in pieces]) + 1
    starts = np.cumsum(lengths) - lengths
    piece = np.repeat(np.arange(len(pieces)), lengths)[:-1]
    is_window = np.arange(len(text)) + WINDOW <= (starts + lengths - 1)[piece]
    order = suffix_array(text)
    order = order[is_window[order]]
    groups = np.flatnonzero(np.r_[True, ~same_prefix(text, order[:-1], order[1:])])
    often = np.add.reduceat(copies[piece[order]], groups) > 1
    marked = np.zeros(len(text) + 2, dtype=np.int8)
    marked[order[np.repeat(often, np.diff(np.r_[groups, len(order)]))] + 1] = 1
    edges = np.diff(marked)
    at, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    return piece[at], at - starts[piece[at]], end - starts[piece[at]]


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.bool_())
    names = ("anchor", "digest", "start", "windows", "again")
    for batch in by_bytes(batches, "bytes"):
        found = [list(pieces_of(text)) for text in batch.column("bytes").to_pylist()]
        columns = list(zip(*(p for pieces in found for p in pieces))) or [()] * len(names)
        rows = pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=names)
        ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
        yield pa.RecordBatch.from_arrays([batch.column("text"), pa.ListArray.from_arrays(ends, rows)], names=["text", "pieces"])


def _fetch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_bytes(batches, "bytes", 1 << 20):
        rows = [(p["anchor"], p["digest"], p["copies"], p["crowded"], text[p["start"]:p["start"] + p["windows"] + WINDOW - 1])
                for text, wanted in zip(batch.column("bytes").to_pylist(), batch.column("wanted").to_pylist()) for p in wanted]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.binary(), pa.int64(), pa.bool_(), pa.binary()))],
            names=["anchor", "digest", "copies", "crowded", "bytes"])


def _search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffix arrays over pieces sorted by anchor; all pieces of an anchor are in one."""
    held: list[tuple] = []
    size, last = 0, None

    def found() -> pa.RecordBatch:
        digests, copies, texts = zip(*held)
        piece, start, end = repeated_windows(list(texts), np.array(copies))
        ends = np.searchsorted(piece, np.arange(len(digests) + 1))
        runs = pa.StructArray.from_arrays([pa.array(start), pa.array(end)], names=["from", "to"])
        return pa.RecordBatch.from_arrays(
            [pa.array(digests, pa.binary()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs)], names=["digest", "runs"])

    for batch in batches:
        for anchor, *piece in zip(*(batch.column(c).to_pylist() for c in ("anchor", "digest", "copies", "bytes"))):
            if size >= ARRAY_BYTES and anchor != last:
                yield found()
                held, size = [], 0
            held.append(tuple(piece))
            size += len(piece[-1])
            last = anchor
    if held:
        yield found()


def _prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_bytes(batches, "bytes", 1 << 17):
        rows = [(digest, at, copies, hashlib.blake2b(text[at:at + WINDOW], digest_size=16).digest())
                for digest, copies, text in zip(*(batch.column(c).to_pylist() for c in ("digest", "copies", "bytes")))
                for at in range(len(text) - WINDOW + 1)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), (pa.binary(), pa.int64(), pa.int64(), pa.binary()))],
            names=["digest", "from", "copies", "prefix"])


def _remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_bytes(batches, "bytes"):
        rows = []
        for name, text, spans in zip(*(batch.column(c).to_pylist() for c in ("text", "bytes", "spans"))):
            kept, end, n_spans = [], 0, 0
            for span in sorted(spans, key=lambda s: s["from"]):
                if not n_spans or span["from"] > end:
                    kept.append(text[end:span["from"]])
                    n_spans += 1
                end = max(end, span["to"] + WINDOW - 1)
            kept = b"".join([*kept, text[end:]])
            rows.append((name, len(text) - len(kept), n_spans, kept))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), (pa.binary(), pa.int64(), pa.int64(), pa.binary()))],
            names=["text", "n_removed", "n_spans", "kept"])


def without_repeats(documents: DataFrame) -> DataFrame:
    """What is left of texts when strings that occur more than once are removed.

    Returns text (a 16-byte name of the text), copies, n_bytes, n_removed,
    n_spans and kept. A byte goes if any string of ``WINDOW`` bytes over it
    starts anywhere else, in this text or another, judged on whole texts before
    anything is removed. ``kept`` is null where nothing or everything goes.

    There is one row per distinct text. A repeated row is a second place for
    all of its strings. Null counts as empty. Only text is read.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "repeats")
    texts = documents.select(text_name("text"), F.coalesce("text", F.lit("")).cast("binary").alias("bytes"))

    # One row per distinct text; its copies meet partly before the shuffle.
    (texts.groupBy("text").agg(F.count(F.lit(1)).alias("copies"), F.first(F.length("bytes")).alias("n_bytes"))
     .write.parquet(f"{folder}/texts"))
    names = spark.read.parquet(f"{folder}/texts")
    cuts = texts.where(F.length("bytes") >= WINDOW).mapInArrow(
        _cut, "text binary, pieces array<struct<anchor long, digest binary, start long, windows long, again boolean>>")
    (cuts.dropDuplicates(["text"]).join(names, "text").select("text", "copies", F.inline("pieces"))
     .write.parquet(f"{folder}/pieces"))
    pieces = spark.read.parquet(f"{folder}/pieces")

    # Windows recur only where an anchor does. If all its pieces are equal, all their windows do.
    (pieces.groupBy("anchor")
     .agg(F.sum("copies").alias("n"), (F.max("again") | (F.min("digest") != F.max("digest"))).alias("mixed"))
     .where("n > 1 or mixed").drop("n").write.parquet(f"{folder}/anchors"))
    # Both sides come from files, so that Spark can split an anchor that many texts share.
    pieces.join(spark.read.parquet(f"{folder}/anchors"), "anchor").write.parquet(f"{folder}/recurring")
    recurring = spark.read.parquet(f"{folder}/recurring")

    (recurring.where("mixed").groupBy("anchor", "digest")
     .agg(F.sum("copies").alias("copies"), F.min(F.struct("text", "start", "windows")).alias("at"))
     .write.parquet(f"{folder}/mixed"))
    mixed = spark.read.parquet(f"{folder}/mixed")
    crowds = mixed.groupBy("anchor").agg((F.count(F.lit(1)) > ARRAY_PIECES).alias("crowded"))
    wanted = mixed.join(crowds, "anchor").groupBy("at.text").agg(
        F.collect_list(F.struct("anchor", "digest", "copies", "crowded", "at.start", "at.windows")).alias("wanted"))
    (texts.dropDuplicates(["text"]).join(wanted, "text")
     .mapInArrow(_fetch, "anchor long, digest binary, copies long, crowded boolean, bytes binary")
     .write.parquet(f"{folder}/fetched"))
    fetched = spark.read.parquet(f"{folder}/fetched")

    spans = "digest binary, runs array<struct<from long, to long>>"
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (fetched.where("not crowded").repartition(tasks, "anchor").sortWithinPartitions("anchor")
     .mapInArrow(_search, spans).write.parquet(f"{folder}/found"))
    # Suffixes of an anchor with too many pieces for one array are dealt into buckets by their
    # whole prefix; a bucket then needs no sorting, as all in it are equal.
    prefixes = fetched.where("crowded").repartition(tasks).mapInArrow(
        _prefixes, "digest binary, from long, copies long, prefix binary")
    often = prefixes.groupBy("prefix").agg(F.sum("copies").alias("n")).where("n > 1").select("prefix")
    starts = F.sort_array(F.collect_set("from"))
    after = F.transform("starts", lambda at: at + 1)
    runs = F.arrays_zip(F.array_except("starts", after).alias("from"), F.array_except(after, "starts").alias("to"))
    (prefixes.join(often, "prefix").groupBy("digest").agg(starts.alias("starts")).select("digest", runs.alias("runs"))
     .write.mode("append").parquet(f"{folder}/found"))
    found = spark.read.schema(spans).parquet(f"{folder}/found").where(F.size("runs") > 0)

    whole = recurring.where("not mixed").select("text", "start", F.array(
        F.struct(F.lit(0).cast("long").alias("from"), F.col("windows").alias("to"))).alias("runs"))
    part = recurring.where("mixed").join(found, "digest").select("text", "start", "runs")
    moved = F.transform("runs", lambda run: F.struct((F.col("start") + run["from"]).alias("from"), (F.col("start") + run["to"]).alias("to")))
    length = F.aggregate("runs", F.lit(0).cast("long"), lambda total, run: total + run["to"] - run["from"])
    (whole.unionByName(part).groupBy("text")
     .agg(F.sum(length).alias("windows"), F.flatten(F.collect_list(moved)).alias("spans"))
     .write.parquet(f"{folder}/spans"))
    spanned = spark.read.parquet(f"{folder}/spans")
    marked = names.join(spanned.select("text", "windows"), "text", "left")
    everything = F.coalesce(F.col("windows") == F.col("n_bytes") - (WINDOW - 1), F.lit(False))
    partly = marked.where(~everything & F.col("windows").isNotNull()).select("text").join(spanned.select("text", "spans"), "text")
    left = texts.dropDuplicates(["text"]).join(partly, "text").mapInArrow(
        _remove, "text binary, n_removed long, n_spans long, kept binary")
    return marked.join(left, "text", "left").select(
        "text", "copies", F.col("n_bytes").cast("long").alias("n_bytes"),
        F.when(everything, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).cast("long").alias("n_removed"),
        F.when(everything, F.lit(1)).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"), "kept")


def text_name(column: str):
    """16 bytes that name a text by its content; null is named like the empty text."""
    return F.unhex(F.substring(F.sha2(F.coalesce(column, F.lit("")), 256), 1, 32)).alias("text")


def repeats_query(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document recurs elsewhere, and a digest of what is left of it."""
    documents = read_table(spark, folder, "documents")
    results = without_repeats(documents).select(
        "text", "n_bytes", "n_removed", "n_spans",
        F.when(F.col("kept").isNotNull(), F.sha2("kept", 256)).when(F.col("n_removed") > 0, F.sha2(F.lit(""), 256)).alias("changed"))
    rows = documents.select("doc_id", text_name("text"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("sha256"))
    return rows.join(results, "text").select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.coalesce("changed", "sha256").alias("kept_sha256"))
