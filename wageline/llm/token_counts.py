"""Token counts of whole texts, as a public tokenizer's library gives them.

Only lengths leave the Arrow function. Its batches are balanced by bytes, and
texts are cut where no token can reach across, so that memory does not follow
the longest text and a piece that recurs is encoded once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wageline.llm.batches import by_bytes, texts, with_columns
from wageline.sources.tables import read_table

#: Longest context of the models that the counts are for.
TOKEN_LIMIT = 4096

#: Pieces of text whose counts a task keeps; beyond that it starts anew.
KNOWN_PIECES = 500_000

_LEAD = "▁"  # how SentencePiece writes a space
_PIECE = re.compile(r" *[^ ]+| +\Z")


def _piece_counter(content: bytes) -> Callable[[list[str]], list[int]]:
    """Counts by a SentencePiece model.

    If every piece has its spaces in front, no token reaches from a letter over
    a following space, so a text may be cut before any run of spaces. The
    library itself puts one space before what it encodes; a cut drops one.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    encode = lambda parts: [len(x) for x in model.encode(parts, num_threads=1)]
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    spaces_lead = not any(_LEAD in p.lstrip(_LEAD) for p in pieces)
    # A model that rewrites white space is given whole texts.
    probes = [" a  b ", "\u3000a\u00a0b\t c", "\n \n  d\u2003 "]
    cut = lambda t: [p[1:] if i else p for i, p in enumerate(_PIECE.findall(t))]
    if not spaces_lead or [sum(encode(cut(p))) for p in probes] != encode(probes):
        return encode

    length: dict[str, int] = {}

    def count(batch: list[str]) -> list[int]:
        cuts = []
        for text in batch:
            plain = "  " not in text and not text.startswith(" ") and not text.endswith(" ")
            cuts.append(text.split(" ") if plain else cut(text))
        if len(length) > KNOWN_PIECES:
            length.clear()
        new = list(set().union(*cuts).difference(length))
        length.update(zip(new, encode(new)))
        return [sum(map(length.__getitem__, parts)) for parts in cuts]

    return count


def _vocabulary_counter(content: bytes) -> Callable[[list[str]], list[int]]:
    """Counts by a tokenizers file, with special strings in a text taken as the library does."""
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(content.decode("utf-8"))
    model.no_truncation()
    model.no_padding()
    return lambda batch: [len(x.ids) for x in model.encode_batch(batch, add_special_tokens=False)]


def count_tokens(documents: DataFrame, tokenizer_file: str, *, id_column: str = "doc_id",
                 text_column: str = "text", limit: int = TOKEN_LIMIT) -> DataFrame:
    """One row per document: id, n_bytes, n_tokens and over_limit.

    ``tokenizer_file`` ends in .model (SentencePiece) or .json (tokenizers). It
    is read once where the job starts and travels with the tasks. Whole texts
    are counted without begin, end or padding tokens. A null text counts as
    empty: 0 bytes, 0 tokens. Repeated rows stay repeated; other columns are
    not read.
    """
    with open(tokenizer_file, "rb") as file:
        content = file.read()
    make = _vocabulary_counter if tokenizer_file.endswith(".json") else _piece_counter
    rows = documents.select(F.col(id_column), F.col(text_column).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = make(content)
        for batch in by_bytes(batches, "_text"):
            whole = texts(batch, "_text")
            n_bytes = np.array([len(t.encode("utf-8", "surrogatepass")) for t in whole], dtype=np.int64)
            n_tokens = np.array(count(whole), dtype=np.int64)
            yield with_columns(batch, [id_column], n_bytes=pa.array(n_bytes),
                               n_tokens=pa.array(n_tokens), over_limit=pa.array(n_tokens > limit))

    kind = rows.schema[id_column].dataType.simpleString()
    return rows.mapInArrow(
        run, f"`{id_column}` {kind}, n_bytes long, n_tokens long, over_limit boolean")


def token_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document under the 32,000-piece vocabulary."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, folder, "documents"), model)
