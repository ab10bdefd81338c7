"""Language identification with a byte-level convolutional network.

Filters of several widths slide over windows of bytes; each filter's largest
response feeds a softmax over the languages. The network is trained with numpy
on labelled text; whole texts are then cut into fixed-length windows, scored in
batches, and the windows' probabilities averaged.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.bytetext import Block, text_blocks
from ledgerflow.llm.staging import read_documents

WINDOW_BYTES = 256
LANGUAGE_WINDOWS = 1500
WIDTHS = (2, 3, 4)
FILTERS = 12
EMBEDDING = 8
UNDETERMINED = "und"
_BATCH_WINDOWS = 1024
_ASCII_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])


def held_out() -> Column:
    """The fifth of all documents, by a checksum of their id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


@dataclass
class ByteNetwork:
    languages: list[str]
    embedding: np.ndarray  # 256 x EMBEDDING
    filters: list[np.ndarray]  # width x EMBEDDING x FILTERS, one per width
    biases: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def features(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's largest response in each window, and where it is."""
        responses, places = [], []
        for kernel in self.filters:
            width = len(kernel)
            tables = [(self.embedding @ part).astype(np.float32) for part in kernel]
            total = tables[0][windows[:, : windows.shape[1] - width + 1]]
            for shift in range(1, width):
                total += tables[shift][windows[:, shift : windows.shape[1] - width + 1 + shift]]
            place = total.argmax(axis=1)
            places.append(place)
            responses.append(np.take_along_axis(total, place[:, None, :], axis=1)[:, 0])
        return np.concatenate(responses, axis=1) + self.biases, np.concatenate(places, axis=1)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return _softmax(np.maximum(self.features(windows)[0], 0) @ self.output + self.output_bias)


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def train_network(texts: list[bytes], languages: list[str], epochs: int = 8, rate: float = 0.01, seed: int = 1) -> ByteNetwork:
    """Fit the network to windows and their languages by Adam on the cross-entropy."""
    random = np.random.default_rng(seed)
    names = sorted(set(languages))
    target = np.array([names.index(language) for language in languages])
    windows = np.zeros((len(texts), WINDOW_BYTES), dtype=np.uint8)
    for row, text in enumerate(texts):
        windows[row, : len(text[:WINDOW_BYTES])] = np.frombuffer(text[:WINDOW_BYTES], np.uint8)
    count = FILTERS * len(WIDTHS)
    net = ByteNetwork(
        names,
        random.normal(0, 0.5, (256, EMBEDDING)),
        [random.normal(0, 0.5 / np.sqrt(width), (width, EMBEDDING, FILTERS)) for width in WIDTHS],
        np.zeros(count),
        random.normal(0, 0.3, (count, len(names))),
        np.zeros(len(names)),
    )
    parameters = [net.embedding, *net.filters, net.biases, net.output, net.output_bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    step = 0
    for _ in range(epochs):
        for chosen in np.array_split(random.permutation(len(windows)), max(1, len(windows) // 64)):
            batch = windows[chosen]
            responses, places = net.features(batch)
            active = np.maximum(responses, 0)
            error = _softmax(active @ net.output + net.output_bias)
            error[np.arange(len(chosen)), target[chosen]] -= 1
            error /= len(chosen)
            back = (error @ net.output.T) * (responses > 0)
            gradients = [np.zeros_like(p) for p in parameters]
            for number, kernel in enumerate(net.filters):
                part = slice(number * FILTERS, (number + 1) * FILTERS)
                for shift in range(len(kernel)):
                    seen = np.take_along_axis(batch, places[:, part] + shift, axis=1)  # rows x filters
                    gradients[1 + number][shift] = np.einsum("nf,nfe->ef", back[:, part], net.embedding[seen])
                    np.add.at(gradients[0], seen, back[:, part, None] * kernel[shift].T)
            gradients[-3:] = [back.sum(axis=0), active.T @ error, error.sum(axis=0)]
            step += 1
            for parameter, gradient, (mean, square) in zip(parameters, gradients, moments, strict=True):
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient**2 - square)
                parameter -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return net


def labelled_windows(docs: DataFrame, limit: int = LANGUAGE_WINDOWS) -> tuple[list[bytes], list[str]]:
    """One window from somewhere in each of at most ``limit`` labelled texts of every language, chosen by hash."""
    draw = F.xxhash64("doc_id", "text")
    start = F.pmod(draw, F.greatest(F.length("text") - WINDOW_BYTES // 2, F.lit(1))) + 1
    usable = docs.filter(~held_out() & F.col("lang").isNotNull() & (F.length("text") >= 20))
    sizes = usable.groupBy("lang").agg(F.count("*").alias("texts"))
    # About twice as many as wanted leave the tasks, so that no task sorts a whole language.
    place = F.shiftrightunsigned(draw, 34) / F.lit(float(1 << 30))
    rows = usable.join(F.broadcast(sizes), "lang").filter(place * F.col("texts") <= 2 * limit + 20)
    pieces = rows.select("lang", draw.alias("draw"), F.substring("text", start.cast("int"), F.lit(WINDOW_BYTES)).alias("piece"))
    taken: Counter[str] = Counter()
    found = []
    for row in sorted(pieces.collect(), key=lambda r: (r["draw"] % (1 << 64), r["lang"], r["piece"])):
        taken[row["lang"]] += 1
        if taken[row["lang"]] <= limit:
            found.append(row)
    return [r["piece"].encode() for r in found], [r["lang"] for r in found]


def row_probabilities(block: Block, net: ByteNetwork) -> np.ndarray:
    """Each row's language probabilities, averaged over all its windows by their length."""
    sizes = np.diff(block.bounds)
    counts = -(-sizes // WINDOW_BYTES)
    rows = np.repeat(np.arange(block.rows), counts)
    inner = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = block.bounds[rows] + inner * WINDOW_BYTES
    ends = np.minimum(starts + WINDOW_BYTES, block.bounds[rows + 1])
    total = np.zeros((block.rows, len(net.languages)))
    for at in range(0, len(rows), _BATCH_WINDOWS):
        part = slice(at, at + _BATCH_WINDOWS)
        places = starts[part, None] + np.arange(WINDOW_BYTES)
        inside = places < ends[part, None]
        windows = np.where(inside, block.data[np.minimum(places, len(block.data) - 1)], 0)
        np.add.at(total, rows[part], net.probabilities(windows) * (ends - starts)[part, None])
    return total / np.maximum(sizes, 1)[:, None]


def identify_languages(docs: DataFrame, net: ByteNetwork | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and its ``score`` for every whole text.

    Null texts, texts without a letter, and all texts if nothing was learned give
    ``und`` with score 0. Ties go to the language that sorts first.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                ids = batch.column(0).slice(block.first_row, block.rows)
                letters = np.concatenate(([0], np.cumsum(_ASCII_LETTER[block.data])))[block.bounds]
                readable = np.diff(letters) > 0
                for row in np.flatnonzero(~readable):
                    text = bytes(block.data[block.bounds[row] : block.bounds[row + 1]]).decode()
                    readable[row] = any(map(str.isalpha, text))
                if net is None:
                    names, scores = [UNDETERMINED] * block.rows, np.zeros(block.rows)
                else:
                    chances = row_probabilities(block, net)
                    best = chances.argmax(axis=1)
                    names = [net.languages[b] if r else UNDETERMINED for b, r in zip(best, readable, strict=True)]
                    scores = np.clip(chances.max(axis=1), 0, 1) * readable
                yield pa.RecordBatch.from_arrays([ids, pa.array(names, pa.string()), pa.array(scores)], names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def identified_languages_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's predicted language, learned from the documents that are not held out."""
    docs = read_documents(spark, tables_dir)
    texts, languages = labelled_windows(docs)
    predicted = identify_languages(docs, train_network(texts, languages) if texts else None)
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
