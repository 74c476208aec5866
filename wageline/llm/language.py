"""Language of whole texts by cross-parsing entropy.

A suffix automaton of labelled text per language accepts exactly that text's
substrings. Reading a document through it and starting anew wherever no
substring goes on cuts the document into longest matches. The fewer such
phrases a language needs, weighed by what it costs to name one, the closer the
document is to it.

Labelled text is a bounded sample; every document is parsed whole. All texts
of a batch advance together, one character a step, as rows of one table lookup.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wageline.llm.batches import by_bytes, texts
from wageline.sources.tables import read_table

UNKNOWN = "und"
#: Labelled text per language: so many documents give at most so many characters each.
SAMPLE_DOCUMENTS = 128
SAMPLE_CHARS = 300
#: Characters that one row of the lookup reads; longer texts take several rows.
ROW_CHARS = 1024
#: A text that even its closest language matches in shorter phrases is in none of them.
MIN_PHRASE_CHARS = 1.5
#: So is one below this part of what nearly all labelled texts reach; a text half in another language stays above.
PHRASE_SHARE = 0.5
#: Phrases that a text may have beyond that, so that a few odd words decide nothing.
SPARE_PHRASES = 4

_GAP, _OTHER = 1, 2  # symbols: no letter; a letter that no labelled text has


def suffix_automaton(symbols: np.ndarray, width: int) -> np.ndarray:
    """Next state by (state, symbol) for the substrings of ``symbols``; state 0 is the start, and no step leads there."""
    steps, link, length, last = [{}], [-1], [0], 0
    for symbol in symbols.tolist():
        new = len(steps)
        steps.append({})
        link.append(0)
        length.append(length[last] + 1)
        state = last
        while state != -1 and symbol not in steps[state]:
            steps[state][symbol] = new
            state = link[state]
        if state != -1:
            target = steps[state][symbol]
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                copy = len(steps)
                steps.append(dict(steps[target]))
                link.append(link[target])
                length.append(length[state] + 1)
                while state != -1 and steps[state].get(symbol) == target:
                    steps[state][symbol] = copy
                    state = link[state]
                link[target] = link[new] = copy
        last = new
    table = np.zeros((len(steps), width), dtype=np.int32)
    for state, out in enumerate(steps):
        table[state, list(out)] = list(out.values())
    return table


@lru_cache(maxsize=2)
def _letters() -> np.ndarray:
    """For every code point, the code point of its lower-case letter, or 0 if it is no letter."""
    plain = np.zeros(0x110000, dtype=np.uint32)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            plain[point] = ord(char.lower()[0])
    return plain


@dataclass(frozen=True)
class LanguageModel:
    """Labelled text by language; automata are built where they are used."""

    samples: tuple[tuple[str, str], ...]  # language and its text, by code point
    held_out: tuple[str, ...] = ()  # labelled texts that are not in the samples

    def least_phrase_chars(self) -> float:
        """The mean phrase length below which a text is in none of the languages."""
        # A model of its own, as this one goes to the executors without automata.
        reached = LanguageModel(self.samples).classify(list(self.held_out))[2]
        reached = reached[reached > 0]
        return max(MIN_PHRASE_CHARS, PHRASE_SHARE * float(np.quantile(reached, 0.01))) if len(reached) else MIN_PHRASE_CHARS

    @cached_property
    def symbols(self) -> np.ndarray:
        """For every code point its symbol."""
        letters = _letters()
        known = np.unique(letters[_points(" ".join(text for _, text in self.samples))])
        of_letter = np.full(0x110000, _OTHER, dtype=np.uint8 if len(known) < 250 else np.uint16)
        known = known[known > 0]
        of_letter[known] = np.arange(_OTHER + 1, _OTHER + 1 + len(known))
        of_letter[0] = _GAP
        return of_letter[letters]

    @cached_property
    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All automata as one flat table, the start of each, and the bits that a phrase costs."""
        width = int(self.symbols.max()) + 1
        parts, starts, at = [], [], 0
        for _, text in self.samples:
            table = suffix_automaton(self.encode(text)[0], width)
            starts.append(at)
            parts.append(np.where(table > 0, (table + at) * width, 0))
            at += len(table)
        sizes = np.array([max(2, len(text)) for _, text in self.samples], dtype=np.float64)
        # No step leads to the very first state, so 0 stands for "no such substring".
        return np.concatenate(parts).ravel(), np.array(starts, np.int32) * width, np.log2(sizes)

    def encode(self, text: str) -> tuple[np.ndarray, int]:
        """Symbols with one gap between words and at both ends, and the number of letters."""
        symbols = self.symbols[_points(f" {text} ")]
        gap = symbols == _GAP
        keep = ~gap
        keep[0] = True
        keep[1:] |= ~gap[:-1]
        return symbols[keep], int(len(gap) - gap.sum())

    def phrases(self, encoded: list[np.ndarray]) -> np.ndarray:
        """Longest-match phrases of each text (row) by each language (column)."""
        table, starts, _ = self.tables
        owner, rows = [], []
        for text, symbols in enumerate(encoded):
            for at in range(0, len(symbols), ROW_CHARS):
                owner.append(text)
                rows.append(symbols[at:at + ROW_CHARS])
        order = sorted(range(len(rows)), key=lambda i: -len(rows[i]))
        lengths = np.array([len(rows[i]) for i in order])
        steps = np.zeros((int(lengths[0]) if len(rows) else 0, len(rows)), dtype=np.int32)
        for column, row in enumerate(order):
            steps[:lengths[column], column] = rows[row]
        active = np.searchsorted(-lengths, -np.arange(len(steps)), side="left")
        state = np.repeat(starts[:, None], len(rows), axis=1)
        count = np.zeros((len(starts), len(rows)), dtype=np.int32)
        for symbols, n in zip(steps, active):
            after = table[state[:, :n] + symbols[:n]]
            ended = after == 0
            anew = table[starts[:, None] + symbols[:n]]
            count[:, :n] += ended | (state[:, :n] == starts[:, None])
            # A character that the language never has is a phrase of its own.
            state[:, :n] = np.where(ended, np.where(anew == 0, starts[:, None], anew), after)
        total = np.zeros((len(encoded), len(starts)), dtype=np.int64)
        np.add.at(total, np.array(owner, dtype=np.int64)[order], count.T)
        return total

    def classify(self, batch: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, its posterior probability and the mean phrase length, for each text."""
        n = len(batch)
        names, score, phrase_chars = [UNKNOWN] * n, np.zeros(n), np.zeros(n)
        encoded = [self.encode(text) for text in batch]
        lettered = [i for i, (_, letters) in enumerate(encoded) if letters]
        if not lettered or not self.samples:
            return names, score, phrase_chars
        phrases = self.phrases([encoded[i][0] for i in lettered])
        bits = phrases * self.tables[2]
        best = bits.argmin(axis=1)
        least = bits.min(axis=1, keepdims=True)
        score[lettered] = 1 / np.exp2(np.maximum(least - bits, -1000)).sum(axis=1)
        phrase_chars[lettered] = [len(encoded[i][0]) for i in lettered] / phrases[range(len(best)), best]
        for i, language in zip(lettered, best.tolist()):
            names[i] = self.samples[language][0]
        return names, score, phrase_chars


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def learn_languages(labelled: DataFrame, *, documents: int = SAMPLE_DOCUMENTS,
                    chars: int = SAMPLE_CHARS) -> LanguageModel:
    """A model from rows of doc_id, text and lang.

    Of each language, at most ``documents`` rows give at most ``chars``
    characters each, and as many others are held out to tell how well known
    languages match. Which ones depends on a hash of doc_id only, so a rerun
    learns the same. Rows with a null in any of the three columns are left out.
    """
    order = F.xxhash64("doc_id")
    known = labelled.select("doc_id", "text", "lang").dropna()
    # The first row of each of so many hash groups, the last held out: no language meets in one task.
    firsts = (known.groupBy("lang", F.pmod(order, F.lit(documents)).alias("part"))
              .agg(F.min(order).alias("least"), F.max(order).alias("most"))
              .select("lang", "least", F.explode(F.array_distinct(F.array("least", "most"))).alias("first"))
              .select("lang", "first", (F.col("first") == F.col("least")).alias("learned")))
    start = F.pmod(order, F.greatest(F.lit(1), F.length("text") - chars)).cast("int") + 1
    parts = known.select("lang", order.alias("first"), F.substring("text", start, F.lit(chars)).alias("text"))
    # At most twice ``documents`` rows of a few short values per language.
    picked = parts.join(F.broadcast(firsts), ["lang", "first"]).distinct().collect()
    by_language: dict[str, list] = {}
    for row in sorted(r for r in picked if r["learned"]):
        by_language.setdefault(row["lang"], []).append(row["text"])
    return LanguageModel(tuple((lang, " ".join(parts)) for lang, parts in sorted(by_language.items())),
                         tuple(sorted(r["text"] for r in picked if not r["learned"])))


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document: doc_id, lang_pred, score, phrase_chars.

    ``score`` is the probability of the language if every phrase costs its
    name's bits; ``phrase_chars`` is the mean length of its matches. A null
    text, or one without letters, is ``und`` with both at 0; ties go to the
    first language by code point. Repeated rows stay repeated, and only doc_id
    and text are read.
    """
    rows = documents.select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            names, score, phrase_chars = model.classify(texts(batch, "text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score), pa.array(phrase_chars)],
                names=["doc_id", "lang_pred", "score", "phrase_chars"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, lang_pred string, score double, phrase_chars double")


def in_known_language(documents: DataFrame, model: LanguageModel,
                      min_phrase_chars: float | None = None) -> DataFrame:
    """The documents whose text is in one of the model's languages, all columns kept.

    Texts without letters go, and so do those that even the closest language
    matches only in phrases shorter than ``min_phrase_chars`` on average, by
    default half of what the model's held-out texts reach. Short texts need only
    ``MIN_PHRASE_CHARS``, as a few words say little.
    """
    schema = documents.schema
    least = model.least_phrase_chars() if min_phrase_chars is None else min_phrase_chars

    def fits(text: str, chars: float) -> bool:
        spare = (len(text) + 2) * (1 / chars - 1 / least) <= SPARE_PHRASES if chars else False
        return chars >= least or (chars >= MIN_PHRASE_CHARS and spare)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            held = texts(batch, "text")
            names, _, phrase_chars = model.classify(held)
            keep = [n != UNKNOWN and fits(t, c) for t, n, c in zip(held, names, phrase_chars.tolist())]
            yield batch.filter(pa.array(keep, pa.bool_()))

    return documents.mapInArrow(run, schema)


#: One of this many folds, by a hash of doc_id, is kept from learning.
FOLDS, HELD_OUT = 3, 1


def fold() -> F.Column:
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS


def language_query(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    documents = read_table(spark, folder, "documents")
    model = learn_languages(documents.where(fold() != HELD_OUT))
    found = identify(documents, model)
    held_out = F.coalesce(fold() == HELD_OUT, F.lit(False)).alias("held_out")
    return found.select("doc_id", held_out, "lang_pred", "score", "phrase_chars")
