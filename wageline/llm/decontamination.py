"""Benchmark passages inside training documents, found up to a budget of edits.

Pigeonhole edit matching: a benchmark item that may differ in k edits is cut
into k + 1 pieces, so at least one piece occurs unchanged. One automaton finds
the exact hits of all pieces in a text; around each hit, Myers' bit-parallel
algorithm measures the edit distance of the whole item.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wageline.llm.batches import by_bytes
from wageline.sources.tables import read_table

#: Edits allowed per character of an item.
ERROR_RATE = 0.08
#: Shorter items are no evidence inside a text: they match only a text that equals them.
MIN_ITEM_CHARS = 40
#: Text of benchmark items that one pass over the documents looks for.
BLOCK_BYTES = 16 << 20


def normalise(text: str) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join(text.lower().split())


def cut_pieces(item: str, budget: int) -> list[tuple[int, str]]:
    """``budget`` + 1 pieces of nearly equal length, with their offsets."""
    bounds = [len(item) * i // (budget + 1) for i in range(budget + 2)]
    return [(a, item[a:b]) for a, b in zip(bounds, bounds[1:])]


def letter_masks(item: str) -> dict[str, int]:
    """For each character, the positions at which the item has it, as bits."""
    masks: dict[str, int] = defaultdict(int)
    for position, char in enumerate(item):
        masks[char] |= 1 << position
    return dict(masks)


def closest(masks: dict[str, int], length: int, window: str) -> tuple[int, int]:
    """The least edit distance of the item to any part of ``window``, and where that part ends."""
    full, top = (1 << length) - 1, 1 << (length - 1)
    more, less, score = full, 0, length
    best, best_end = length, 0
    for end, char in enumerate(window, 1):
        equal = masks.get(char, 0)
        vertical = equal | less
        diagonal = (((equal & more) + more) ^ more) | equal
        up = less | ~(diagonal | more) & full
        down = more & diagonal
        if up & top:
            score += 1
        elif down & top:
            score -= 1
        up, down = up << 1, down << 1
        more = (down | ~(vertical | up)) & full
        less = up & vertical & full
        if score < best:
            best, best_end = score, end
    return best, best_end


class ItemFinder:
    """Finds the items of one block in normalised texts."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float, min_chars: int):
        self.items, self.whole = [], defaultdict(list)
        self.pieces = ahocorasick.Automaton()
        at: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for item_id, raw in items:
            item = normalise(raw)
            if len(item) < min_chars:
                if item:
                    self.whole[item].append(item_id)
                continue
            budget = int(error_rate * len(item))
            for offset, piece in cut_pieces(item, budget):
                at[piece].append((len(self.items), offset))
            self.items.append((item_id, len(item), budget, letter_masks(item)))
        for piece, places in at.items():
            self.pieces.add_word(piece, (len(piece), places))
        self.pieces.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int, int]]:
        """(item id, edits, end in the normalised text) for every item within its budget."""
        text = normalise(text)
        for item_id in self.whole.get(text, ()):
            yield item_id, 0, len(text)
        if not self.items:
            return
        starts: dict[int, set[int]] = defaultdict(set)
        for end, (length, places) in self.pieces.iter(text):
            for item, offset in places:
                starts[item].add(end + 1 - length - offset)
        for item, found in starts.items():
            item_id, length, budget, masks = self.items[item]
            best, best_end, covered = budget + 1, 0, None
            for start in sorted(found):
                # A match through this hit begins at most ``budget`` away from its start.
                if covered is not None and start <= covered:
                    continue
                low = max(0, start - budget)
                edits, end = closest(masks, length, text[low:start + length + 3 * budget])
                covered = start + budget
                if edits < best:
                    best, best_end = edits, low + end
            if best <= budget:
                yield item_id, best, best_end


def find_items(documents: DataFrame, benchmark: DataFrame, *, error_rate: float = ERROR_RATE,
               min_chars: int = MIN_ITEM_CHARS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document and benchmark item it holds: doc_id, item_id, edits, end_char.

    Items of at least ``min_chars`` are found anywhere in a text with up to
    ``error_rate`` edits per character, after lower-casing and with white space
    as single spaces; ``end_char`` is where the closest match ends in that form.
    Null and empty texts and items match nothing. Repeated document rows give
    repeated results, repeated items one. The benchmark is handled in blocks of
    ``block_bytes``, each with its own pass over the documents, so any size of
    benchmark fits the tasks. Other columns are not read.
    """
    items = benchmark.select("item_id", "text").where("text is not null").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    rows = documents.select("doc_id", "text").where("text is not null")
    schema = (f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, "
              f"item_id {items.schema['item_id'].dataType.simpleString()}, edits int, end_char long")
    found = None
    for block in range(blocks):
        part = [tuple(r) for r in items.where(
            F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()]
        matches = rows.mapInArrow(_finder(part, error_rate, min_chars, schema), schema)
        found = matches if found is None else found.union(matches)
    return found


def _finder(items: list[tuple[int, str]], error_rate: float, min_chars: int, schema: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = ItemFinder(items, error_rate, min_chars)
        for batch in by_bytes(batches, "text"):
            places, rows = [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                for match in finder.find(text):
                    places.append(row)
                    rows.append(match)
            item_ids, edits, ends = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(places, pa.int64())),
                 pa.array(item_ids, pa.int64()), pa.array(edits, pa.int32()),
                 pa.array(ends, pa.int64())],
                names=["doc_id", "item_id", "edits", "end_char"])
    return run


def without_items(documents: DataFrame, benchmark: DataFrame, **limits) -> DataFrame:
    """The documents that hold no benchmark item, all columns kept.

    A document goes as a whole, with every row of its doc_id. Rows with a null
    doc_id cannot be told apart, so they go if any of them holds an item.
    """
    held = find_items(documents, benchmark, **limits).select(F.col("doc_id").alias("_held")).distinct()
    return documents.join(held, documents["doc_id"].eqNullSafe(held["_held"]), "left_anti")


def benchmark_passages_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in any document."""
    return find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
