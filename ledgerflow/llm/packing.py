"""Pack documents into fixed-length token sequences by concatenating and cutting.

Pass one tokenizes each document once and writes its ids with a running token
count per partition. The partitions' totals, summed in order, turn these counts
into positions in one endless token stream. Pass two cuts the stream every
``length`` tokens: a document becomes one piece per sequence it touches, so only
the stream's last sequence is short. No document is moved between tasks.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.bytetext import release_free_memory
from ledgerflow.llm.staging import read_documents, shift_by_part, stored

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
CACHED_PIECES = 200_000

# The vocabulary's own split rule, spelled out for the Latin-1 letters and digits.
_LATIN_PIECES = re.compile(
    r"[a-zªµºß-öø-ÿ]+|'(?:[stmd]|re|ve|ll)|[^\t-\r \x85\xa0a-zªµºß-öø-ÿ0-9²³¹¼½¾]+|[0-9²³¹¼½¾]"
)
_UNUSUAL = re.compile(r"[^\x00-\xff]|<\|")
_WORD_REST = re.compile(r"[^\t-\r ]*")
_SPACES = frozenset("\t\n\v\f\r ")


def _pieces_of(text: str, unusual: set[str]) -> list[str]:
    """The pieces a text is cut into. Words outside Latin-1 or with special tokens stay whole and join ``unusual``."""
    if "<|" not in text and len(text.encode("latin-1", "ignore")) == len(text):
        return _LATIN_PIECES.findall(text.lower())
    pieces, end = [], 0
    for found in _UNUSUAL.finditer(text):
        start = found.start()
        if start < end:
            continue
        while start > end and text[start - 1] not in _SPACES:
            start -= 1
        pieces += _LATIN_PIECES.findall(text[end:start].lower())
        end = _WORD_REST.match(text, found.start()).end()
        word = text[start:end]
        pieces.append(word)
        unusual.add(word)
    pieces += _LATIN_PIECES.findall(text[end:].lower())
    return pieces


class WordTokenizer:
    """Token ids of texts, for vocabularies that never join text across white space.

    Texts are cut by the vocabulary's split rule. Frequent pieces are looked up;
    new ones are encoded many at a time. Words outside Latin-1 and special
    tokens go through the full tokenizer.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self._full = Tokenizer.from_file(path)
        self._fast = Tokenizer(self._full.model)
        self._fast.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        vocabulary = self._full.get_vocab()
        self._ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        for token, number in vocabulary.items():
            self._ends[number] = token.endswith("</w>")
        self._known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit integers."""
        unusual: set[str] = set()
        split = [_pieces_of(text or "", unusual) for text in texts]
        new = set().union(*split).difference(self._known)
        self._known.update(self._encode_pieces(list(new - unusual)))
        self._known.update(self._encode_words(list(new & unusual)))
        ids = [b"".join(map(self._known.__getitem__, pieces)) for pieces in split]
        if len(self._known) > CACHED_PIECES:
            for piece in new:
                del self._known[piece]
        return ids

    def _encode_words(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        for word, encoded in zip(words, self._full.encode_batch(words, add_special_tokens=False), strict=True):
            yield word, np.array(encoded.ids, dtype="<u4").tobytes()

    def _encode_pieces(self, pieces: list[str]) -> Iterator[tuple[str, bytes]]:
        for start in range(0, len(pieces), 1000):
            some = pieces[start : start + 1000]
            (encoded,) = self._fast.encode_batch_fast([" ".join(some)], add_special_tokens=False)
            ids = np.array(encoded.ids, dtype="<u4")
            stops = ((np.flatnonzero(self._ends[ids]) + 1) * 4).tolist()
            data = ids.tobytes()
            for piece, begin, stop in zip(some, [0, *stops], stops, strict=False):
                yield piece, data[begin:stop]


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    """A Python worker's own tokenizer: later tasks find the pieces of earlier ones."""
    return WordTokenizer(path)


def tokenize_documents(docs: DataFrame, tokenizer_file: str, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """``doc_id``, its ``ids`` (32-bit little-endian, closed by ``end_id``), and its place among its partition's tokens."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, total = _tokenizer(tokenizer_file), 0
        part, end = TaskContext.get().partitionId(), np.array([end_id], dtype="<u4").tobytes()
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                ids = [found + end for found in tokenizer.encode(batch.column(1).to_pylist())]
                counts = np.array([len(found) // 4 for found in ids], dtype=np.int64)
                before = total + np.cumsum(counts) - counts
                total += int(counts.sum())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(ids, pa.binary()), pa.array(counts), pa.array(before), pa.array(np.full(len(ids), part, np.int32))],
                    names=["doc_id", "ids", "doc_tokens", "at", "part"],
                )
            release_free_memory()

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, ids binary, doc_tokens long, at long, part int"
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: a stretch of one document inside one sequence.

    ``ids`` holds the piece's token ids, ``start`` its place in the document,
    ``offset`` its place in the sequence. ``continued`` and ``continues`` mark
    pieces cut at a sequence's start or end. Null texts are empty (one closing
    id); repeated rows are packed once each; an empty table gives no rows.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    tokens = stored(tokenize_documents(docs, tokenizer_file), "tokens")
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    placed = shift_by_part(spark, tokens, totals, "at")
    first = F.floor(F.col("at") / length)
    last = F.floor((F.col("at") + F.col("doc_tokens") - 1) / length)
    pieces = placed.withColumn("sequence_id", F.explode(F.sequence(first, last)))
    start = F.greatest(F.lit(0), F.col("sequence_id") * length - F.col("at"))
    stop = F.least(F.col("doc_tokens"), (F.col("sequence_id") + 1) * length - F.col("at"))
    return pieces.withColumns({"start": start, "length": stop - start}).select(
        "doc_id",
        "start",
        "length",
        F.expr("substring(ids, cast(start * 4 + 1 as int), cast(length * 4 as int))").alias("ids"),
        "doc_tokens",
        "sequence_id",
        (F.col("at") + F.col("start") - F.col("sequence_id") * length).alias("offset"),
        (F.col("start") > 0).alias("continued"),
        (F.col("start") + F.col("length") < F.col("doc_tokens")).alias("continues"),
    )


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces, their ids given as a CRC-32 of the 32-bit little-endian ids."""
    pieces = pack_documents(read_documents(spark, tables_dir), tokenizer_path())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "continued", "continues"
    )
