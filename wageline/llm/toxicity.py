"""Toxicity of whole texts by a support vector machine on a subsequence string kernel.

Two strings are alike if they share subsequences of a few letters; a gap in one
costs a factor per letter it spans. An insult with letters put in, doubled or
spaced out therefore stays close to the plain one. Strings are described by
their kernel values with a few landmark strings (Nyström's approximation), and
a linear machine separates those that mark toxic texts.

Labelled texts say which of their words come with toxicity; near copies of one
text say it once. A text is as toxic as the worst of its words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wageline.llm.batches import by_bytes, texts
from wageline.llm.near_texts import minhashes, ngrams
from wageline.session import run_dir
from wageline.sources.tables import read_table

#: Letters of a shared subsequence, letters it may span, and the factor for each that it spans.
ORDER, SPAN, DECAY = 4, 8, 0.7
#: Strings are compared in windows of so many letters; longer ones take several.
WINDOW, STEP = 16, 6
#: Labelled texts to learn from at most, and distinct words of them at most.
SAMPLE_TEXTS, SAMPLE_WORDS = 8000, 200_000
#: Share of equal MinHash values from which labelled texts count as copies of one.
COPIES = 0.5
#: Landmarks among words of toxic texts, and among the clean words closest to those. A word that
#: shares no subsequence with any of them could not be found, so there are more than most samples need.
TOXIC_LANDMARKS, CLEAN_LANDMARKS = 512, 64
#: Standard deviations by which toxic texts must hold such a word more often than chance.
EXCESS = 5.0
#: Clean words that the border is drawn against: those closest to the toxic landmarks.
CLOSE_WORDS = 2000
#: Weight of all clean words against that of all toxic ones: a text's many words each have to pass.
CLEAN_WEIGHT = 5.0
#: Times that the border is drawn, each time with the clean words that it got wrong before.
ROUNDS = 4
#: Words whose values a task keeps, beyond which it starts anew, and bytes of the texts that it scores at once.
KNOWN_WORDS, SCORED_BYTES = 100_000, 1 << 20

#: Stands before words one letter too short for a subsequence, so that they have one.
SHORT = "^"

_SPACED = re.compile(r"(?<!\S)\S(?:\s+\S){2,}(?!\S)")
_LETTERS = "abcdefghijklmnopqrstuvwxyzßäöüàâçéèêñóí"
_NUMBER = {c: i for i, c in enumerate(_LETTERS + SHORT, 1)}


def tokens(text: str) -> set[str]:
    """Lower-case words, and each run of single characters as one more word."""
    text = text.lower()
    found = set(text.split())
    found.update("".join(run.split()) for run in _SPACED.findall(text))
    return found


def windows(token: str) -> list[str]:
    """The token's letters, cut into overlapping windows if they are many."""
    letters = "".join(filter(str.isalpha, token))
    if len(letters) == ORDER - 1:
        return [SHORT + letters]
    last = max(0, len(letters) - WINDOW)
    return [letters[at:at + WINDOW] for at in (*range(0, last, STEP), last)]


def _codes(strings: list[str]) -> np.ndarray:
    """Letters as numbers from 1 on, 0 behind the end.

    Letters not listed share those numbers by code point, which keeps the letters of
    one alphabet apart: they follow each other.
    """
    codes = np.zeros((len(strings), WINDOW + SPAN - 1), dtype=np.int32)
    for row, string in enumerate(strings):
        codes[row, :len(string)] = [_NUMBER.get(c) or 1 + ord(c) % len(_LETTERS) for c in string]
    return codes


def _subsequences(codes: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
    """The number of each four-letter subsequence, by how its letters are spread, with its factor."""
    base = len(_NUMBER) + 1
    for a, b, c in combinations(range(1, SPAN), 3):
        n = codes.shape[1] - SPAN + 1
        first, rest = codes[:, :n], (codes[:, a:a + n], codes[:, b:b + n], codes[:, c:c + n])
        number = first
        for letter in rest:
            number = number * base + letter
        yield DECAY ** (c + 1), np.where(rest[-1] > 0, number, 0)


def features(strings: list[str], weights: np.ndarray) -> np.ndarray:
    """The weighted sum of the strings' features: a number for every possible subsequence."""
    table = np.zeros((len(_NUMBER) + 1) ** 4, dtype=np.float32)
    for factor, number in _subsequences(_codes(strings)):
        np.add.at(table, number, factor * weights[:, None].astype(np.float32))
    table[0] = 0
    return table


def products(strings: list[str], table: np.ndarray) -> np.ndarray:
    """The inner product of each string's features with ``table``."""
    out = np.zeros(len(strings), dtype=np.float32)
    order = sorted(range(len(strings)), key=lambda i: len(strings[i]))
    for at in range(0, len(order), 4096):
        rows = order[at:at + 4096]
        codes = _codes([strings[i] for i in rows])[:, :len(strings[rows[-1]]) + SPAN - 1]
        out[rows] = sum(factor * table[number].sum(axis=1) for factor, number in _subsequences(codes))
    return out


def kernel(left: list[str], right: list[str]) -> np.ndarray:
    """The subsequence kernel of every left with every right string."""
    columns = [products(left, features([word], np.ones(1))) for word in right]
    return np.array(columns, dtype=np.float64).reshape(len(right), len(left)).T


def separate(x: np.ndarray, toxic: np.ndarray, clean: np.ndarray, ridge: float = 1e-6,
             steps: int = 30) -> np.ndarray:
    """Weights (bias last) of a linear machine with squared hinge loss, by Newton steps.

    ``toxic`` and ``clean`` say how often a row of ``x`` counts for each side.
    """
    x = np.hstack([x, np.ones((len(x), 1))])
    total = toxic.sum() + clean.sum()
    penalty = np.diag([ridge] * (x.shape[1] - 1) + [1e-9])
    loss = lambda w: w @ penalty @ w + (toxic @ np.maximum(0, 1 - x @ w) ** 2
                                        + clean @ np.maximum(0, 1 + x @ w) ** 2) / total
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        margin = x @ w
        up, down = toxic * (margin < 1) / total, clean * (margin > -1) / total
        gradient = penalty @ w + x.T @ (up * (margin - 1) + down * (margin + 1))
        change = np.linalg.solve(penalty + (x * (up + down)[:, None]).T @ x
                                 + 1e-10 * np.eye(len(w)), gradient)
        rate = 1.0
        while rate > 1e-4 and loss(w - rate * change) > loss(w):
            rate /= 2
        w = w - rate * change
        if np.abs(rate * change).max() < 1e-7:
            break
    return w


@dataclass
class ToxicityModel:
    """Landmarks with their weights, and the curve from a text's worst word to a probability.

    ``heads`` and ``tails`` are the pieces of toxic words cut in two. Neighbours in
    a text that are such pieces are scored as one word too.
    """

    landmarks: list[str] = field(default_factory=list)
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    bias: float = -1.0
    slope: float = 1.0
    offset: float = 0.0
    heads: frozenset[str] = frozenset()
    tails: frozenset[str] = frozenset()

    def __post_init__(self) -> None:
        self._known: dict[str, float] = {}
        self._table: np.ndarray | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_known": {}, "_table": None}

    def word_values(self, words: list[str]) -> np.ndarray:
        """The machine's value of each word: that of its worst window."""
        parts = [windows(w) for w in words]
        owner = np.repeat(np.arange(len(words)), [len(p) for p in parts])
        if self._table is None:  # the weighted sum of all landmarks: one look-up per subsequence
            self._table = features(self.landmarks, self.weights)
        values = products([w for p in parts for w in p], self._table) + self.bias
        worst = np.full(len(words), -np.inf)
        np.maximum.at(worst, owner, values)
        return worst

    def tokens(self, text: str) -> set[str]:
        """The text's tokens, and neighbouring words that may be one toxic word with a space put in."""
        found = tokens(text)
        if not self.heads.isdisjoint(found):
            words = text.lower().split()
            found.update(a + b for a, b in zip(words, words[1:])
                         if a in self.heads and "".join(filter(str.isalpha, b)) in self.tails)
        return found

    def values(self, batch: list[str]) -> np.ndarray:
        """The value of each text's worst word; a text without words has the bias alone."""
        held = [self.tokens(text) for text in batch]
        if len(self._known) > KNOWN_WORDS:
            self._known.clear()
        new = list(set().union(*held).difference(self._known))
        self._known.update(zip(new, self.word_values(new).tolist()))
        return np.array([max(map(self._known.__getitem__, words), default=self.bias) for words in held])

    def scores(self, batch: list[str]) -> np.ndarray:
        """The probability that each text is toxic."""
        return 1 / (1 + np.exp(np.clip(-self.slope * self.values(batch) - self.offset, -500, 500)))


def disguised(word: str) -> list[str]:
    """The word with a letter put in, at each inner place; the letter changes from place to place.

    Very short words stay as they are: with another letter they would be too many other words.
    """
    if word.startswith(SHORT):
        return [word]
    letters = "abcdefghijklmnopqrstuvwxyz"
    return [(word[:at] + letters[(7 * at + len(word)) % 26] + word[at:])[:WINDOW] for at in range(1, len(word))]


def fit(words: list[tuple[str, int, int]]) -> ToxicityModel:
    """A machine from (word, toxic texts, clean texts) counts, without its probability curve.

    Toxic texts hold mostly ordinary words. The toxic side is therefore the
    words that come with toxicity far more often than chance, plain and with a
    letter put in; the other side is those words of clean texts that are
    closest to them. Both sides weigh the same. The landmarks only span the
    space; every such word is learned from, however many there are.
    """
    merged: dict[str, list[int]] = {}
    for word, n_toxic, n_clean in words:
        for part in windows(word):
            if len(part) >= ORDER:
                counts = merged.setdefault(part, [0, 0])
                counts[0] += n_toxic
                counts[1] += n_clean
    names = sorted(merged)
    toxic, clean = np.array([merged[w] for w in names], dtype=np.float64).reshape(-1, 2).T
    if not toxic.sum() or not clean.sum():
        return ToxicityModel()
    share = toxic.sum() / (toxic.sum() + clean.sum())
    seen = toxic + clean
    excess = (toxic - share * seen) / np.sqrt(seen * share * (1 - share) + 1)
    leading = [names[i] for i in np.lexsort((np.arange(len(names)), -excess))
               if excess[i] > EXCESS and toxic[i] > clean[i]]
    if not leading:
        return ToxicityModel()
    # Clean words by how much of the landmarks' own kernel values they reach.
    own = np.array([products([w], features([w], np.ones(1)))[0] for w in leading])
    ordinary = [w for w, c, e in zip(names, clean, excess) if c > 0 and e < EXCESS]
    near = products(ordinary, features(leading, 1 / own))
    close = [ordinary[i] for i in np.lexsort((np.arange(len(near)), -near))[:CLOSE_WORDS]]
    landmarks = leading[:TOXIC_LANDMARKS] + close[:CLEAN_LANDMARKS]
    gram = kernel(landmarks, landmarks)
    project = np.linalg.inv(gram + 0.02 * np.diag(np.diag(gram) + 1e-6))
    forms = [disguised(word) for word in leading]
    bad = leading + [form for own_forms in forms for form in own_forms]
    # Words weigh as the toxic texts that hold them; all disguised forms of one weigh half as much.
    heavy = np.array([merged[w][0] for w in leading]) / sum(merged[w][0] for w in leading)
    weights = np.concatenate([heavy, *(np.full(len(f), h / 2 / len(f)) for f, h in zip(forms, heavy))])
    model = ToxicityModel(landmarks)
    for _ in range(ROUNDS):
        # Coordinates in the span of the landmarks.
        x = kernel(bad + close, landmarks) @ project
        toxic_side = np.concatenate([weights, np.zeros(len(close))])
        w = separate(x, toxic_side, CLEAN_WEIGHT * (toxic_side == 0) / max(1, len(close)))
        model = ToxicityModel(landmarks, project @ w[:-1], float(w[-1]) if close else -0.5 * w[:-1].max())
        # Ordinary words that the border takes for toxic join the other side.
        values = model.word_values(ordinary)
        wrong = [ordinary[i] for i in np.lexsort((np.arange(len(values)), -values))[:CLOSE_WORDS]
                 if values[i] > -0.5]
        if set(wrong) <= set(close):
            break
        close += sorted(set(wrong) - set(close))
    cuts = [(word[:at], word[at:]) for word in leading for at in range(2, len(word) - 1) if word[0] != SHORT]
    model.heads, model.tails = frozenset(a for a, _ in cuts), frozenset(b for _, b in cuts)
    return model


def _curve(values: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from values to labels, by Newton steps."""
    weights = weights / weights.sum()
    x = np.column_stack([values, np.ones(len(values))])
    w = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        change = np.linalg.solve((x * (weights * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2),
                                 x.T @ (weights * (p - labels)) + 1e-3 * (w - [1.0, 0.0]))
        w = w - change
        if np.abs(change).max() < 1e-8:
            break
    return float(max(w[0], 0.0)), float(w[1])


def copy_groups(sketches: dict[int, bytes]) -> dict[int, int]:
    """For each text hash that of the text it copies, from their MinHash values; a text without words is its own."""
    group = {key: key for key in sketches}
    keys = np.array(sorted(key for key, sketch in sketches.items() if sketch), dtype=np.int64)
    values = np.array([np.frombuffer(sketches[key], dtype=np.uint16) for key in keys.tolist()])
    while len(keys):
        alike = (values == values[0]).mean(axis=1) >= COPIES
        group.update(dict.fromkeys(keys[alike].tolist(), int(keys[0])))
        keys, values = keys[~alike], values[~alike]
    return group


def _sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_bytes(batches, "text"):
        sets = [ngrams(t) for t in texts(batch, "text")]
        full = [s for s in sets if len(s)]
        values = iter(minhashes(full)) if full else iter(())
        yield pa.RecordBatch.from_arrays(
            [batch.column("text_hash"),
             pa.array([next(values).tobytes() if len(s) else b"" for s in sets], pa.binary())],
            names=["text_hash", "sketch"])


def learn_toxicity(documents: DataFrame, labels: DataFrame, *, sample_texts: int = SAMPLE_TEXTS,
                   sample_words: int = SAMPLE_WORDS) -> ToxicityModel:
    """A model from the texts of ``documents`` that ``labels`` (doc_id, toxic) marks with 0 or 1.

    At most ``sample_texts`` labels are learned from, those with the least hash
    of doc_id, so a rerun learns the same. Three quarters give the words, at most
    the ``sample_words`` that most texts have; the rest fits the probability
    curve. In both, near copies with the same label count as one text. Rows with
    nulls are left out. Without texts of both labels, every text later scores
    below one half.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "toxicity")
    order = F.xxhash64("doc_id")
    marks = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna() \
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(order, "doc_id").limit(sample_texts)
    # The sample's size is bounded, so the texts need not be shuffled to meet it.
    documents.select("doc_id", "text").dropna().join(F.broadcast(marks), "doc_id") \
        .select("toxic", "text", F.xxhash64("text").alias("text_hash"), (F.pmod(order, F.lit(4)) == 0).alias("measured")) \
        .write.parquet(folder)
    sample = spark.read.parquet(folder)
    group = copy_groups(dict(map(tuple, sample.mapInArrow(_sketches, "text_hash long, sketch binary").collect())))

    def groups(batch: pa.RecordBatch) -> pa.Array:
        return pa.array([group[key] for key in batch.column("text_hash").to_pylist()], pa.int64())

    def held(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            words = [sorted(tokens(t)) for t in texts(batch, "text")]
            rows = np.repeat(np.arange(len(words)), [len(w) for w in words])
            yield pa.RecordBatch.from_arrays(
                [pa.array([w for ws in words for w in ws], pa.string()),
                 batch.column("toxic").take(pa.array(rows)), groups(batch).take(pa.array(rows))],
                names=["word", "toxic", "copies"])

    counts = (sample.where("not measured").mapInArrow(held, "word string, toxic int, copies long").distinct()
              .groupBy("word")
              .agg(F.sum("toxic").alias("n_toxic"), F.sum(1 - F.col("toxic")).alias("n_clean"))
              .orderBy(F.desc(F.col("n_toxic") + F.col("n_clean")), "word").limit(sample_words))
    model = fit([tuple(r) for r in counts.collect()])
    if not model.landmarks:
        return model

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [pa.array(model.values(texts(batch, "text"))), batch.column("toxic"), groups(batch)],
                names=["value", "toxic", "copies"])

    measured = sorted(map(tuple, sample.where("measured").mapInArrow(
        measure, "value double, toxic int, copies long").collect()))
    if not measured:
        return model
    copies = Counter(row[1:] for row in measured)
    model.slope, model.offset = _curve(*np.array([(value, toxic, 1 / copies[toxic, of])
                                                  for value, toxic, of in measured]).T)
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per document: doc_id, score (0 to 1) and predicted (1 from 0.5 on).

    Null and empty texts hold no insult and score like any text without one.
    Repeated rows stay repeated; only doc_id and text are read.
    """
    rows = documents.select("doc_id", "text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text", SCORED_BYTES):
            score = model.scores(texts(batch, "text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                names=["doc_id", "score", "predicted"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, score double, predicted int")


def without_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that score below one half, all columns kept."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text", SCORED_BYTES):
            yield batch.filter(pa.array(model.scores(texts(batch, "text")) < 0.5))

    return documents.mapInArrow(run, documents.schema)


#: One of this many folds, by a hash of doc_id, is kept from learning.
FOLDS, HELD_OUT = 5, 0


def fold() -> F.Column:
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS


def toxicity_query(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labelled ones."""
    documents = read_table(spark, folder, "documents")
    model = learn_toxicity(documents, read_table(spark, folder, "labels").where(fold() != HELD_OUT))
    held_out = F.coalesce(fold() == HELD_OUT, F.lit(False)).alias("held_out")
    return score_toxicity(documents, model).select("doc_id", held_out, "score", "predicted")
