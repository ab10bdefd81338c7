"""Group spelling variants: words one edit apart, each led to its most frequent form.

Words are the maximal runs of Latin letters, A-Z in lower case, of at least
``MIN_LENGTH`` letters and ``MIN_COUNT`` occurrences. Two words are near if one
inserted, deleted or replaced letter separates them.

Words are laid out in blocks by length and by how many of their letters fall into
each of ``CLASSES`` classes of the alphabet. One edit changes these numbers by at
most one each way, so only neighbouring blocks can hold near words. Two blocks are
compared by one matrix product of their letter counts, which gives the squared
distance of every pair: at most two for near words. The few pairs that pass are
checked letter by letter. Blocks are cut into parts of at most ``BLOCK_WORDS``
words, so the matrices stay small, and each comparison returns one row per word
rather than one per pair.

Null texts have no words; repeated rows count each time; words may be of any
length; an empty table gives no rows. Other columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.staging import stored

LETTERS = "[A-Za-z\\u00C0-\\u00FF]+"
MIN_LENGTH = 5
MIN_COUNT = 3
CLASSES = 4
BLOCK_WORDS = 2048
BLOCK_LETTERS = 1 << 21
ALPHABET = [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]
COLUMN = np.zeros(256, dtype=np.int64)
COLUMN[ALPHABET] = range(len(ALPHABET))


def lower_ascii(text: str) -> str:
    """``text`` with A-Z in lower case and everything else unchanged."""
    return text.encode().lower().decode()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    find = re.compile(LETTERS).findall
    for batch in batches:
        counts: Counter = Counter()
        for text in batch.column(0).to_pylist():
            counts.update(find(lower_ascii(text or "")))
        words = [word for word in counts if len(word) >= MIN_LENGTH]
        yield pa.RecordBatch.from_arrays(
            [pa.array(words, pa.string()), pa.array([counts[w] for w in words], pa.int64())], ["word", "n"]
        )


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n`` of all words that are long and frequent enough."""
    counted = docs.select("text").mapInArrow(_count_words, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def _letters(words: str, length: int) -> np.ndarray:
    """Letters of a block, one row per word; the words all have ``length`` letters and stand one after the other."""
    return np.frombuffer(words.encode("latin-1"), dtype=np.uint8).reshape(-1, length)


def _letter_counts(letters: np.ndarray) -> np.ndarray:
    """Occurrences of each letter of the alphabet, one row per word."""
    places = COLUMN[letters] + np.arange(len(letters))[:, None] * len(ALPHABET)
    counts = np.bincount(places.ravel(), minlength=len(letters) * len(ALPHABET)).reshape(len(letters), -1)
    return counts.astype(np.float32 if letters.shape[1] < 4096 else np.float64)  # squares stay exact


def _one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether rows of letters differ by exactly one edit; ``long`` has as many columns or one more."""
    width = short.shape[1]
    if long.shape[1] == width:
        return (short != long).sum(axis=1) == 1
    before = np.logical_and.accumulate(short == long[:, :width], axis=1).sum(axis=1)
    after = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return before + after >= width


def near_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the near pairs between two blocks; words of ``b`` are as long or one letter longer."""
    x, y = _letter_counts(a), _letter_counts(b)
    used = np.flatnonzero(x.any(axis=0))
    ones, squares = np.ones((len(x), 1), x.dtype), (x * x).sum(axis=1, keepdims=True)
    others = np.column_stack(((y * y).sum(axis=1), np.ones(len(y), y.dtype), -2 * y[:, used]))
    distances = np.column_stack((ones, squares, x[:, used])) @ others.T
    left, right = np.divmod(np.flatnonzero(distances <= 2), len(b))
    near = np.zeros(len(left), dtype=bool)
    step = max(1, BLOCK_LETTERS // b.shape[1])
    for at in range(0, len(left), step):
        near[at : at + step] = _one_edit(a[left[at : at + step]], b[right[at : at + step]])
    return left[near], right[near]


NEAR = "word string, n_near long, top_n long, top_word string"


def _best_near(own: dict, others: dict, places: np.ndarray, near: np.ndarray) -> list[tuple]:
    """Per word of ``own``: its near words in ``others``, and the most frequent one, the smallest of equals.

    The words of a block are in order, so the smallest is the first.
    """
    counts = np.array(others["counts"], np.int64)[near]
    order = np.lexsort((near, -counts, places))
    places, near, counts = places[order], near[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], places[1:] != places[:-1])))
    sizes = np.diff(np.append(first, len(places)))

    def word(block: dict, place: int) -> str:
        return block["words"][place * block["length"] : (place + 1) * block["length"]]

    rows = zip(places[first].tolist(), sizes.tolist(), counts[first].tolist(), near[first].tolist(), strict=True)
    return [(word(own, place), size, n, word(others, top)) for place, size, n, top in rows]


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 64):
            found = []
            for pair in batch.slice(start, 64).to_pylist():
                block, other = pair["block"], pair["other"]
                left, right = near_pairs(_letters(block["words"], block["length"]), _letters(other["words"], other["length"]))
                if len(left):
                    found += _best_near(block, other, left, right)
                    if (block["classes"], block["part"]) != (other["classes"], other["part"]):
                        found += _best_near(other, block, right, left)
            columns = list(zip(*found, strict=True)) or [[], [], [], []]
            kinds = [pa.string(), pa.int64(), pa.int64(), pa.string()]
            arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, ["word", "n_near", "top_n", "top_word"])


def _blocks(words: DataFrame) -> DataFrame:
    """Words packed into rows ``block``: ``length, classes, part``, the words in one string, and their counts."""
    dealt = ["".join(chr(c) for c in ALPHABET[start::CLASSES]) for start in range(CLASSES)]
    classes = F.array(*[F.length("word") - F.length(F.translate("word", letters, "")) for letters in dealt])
    placed = words.withColumns({"length": F.length("word"), "classes": classes})
    sizes = placed.groupBy("length", "classes").agg(F.count(F.lit(1)).alias("size"))
    limit = F.greatest(F.least(F.lit(BLOCK_WORDS), F.floor(F.lit(BLOCK_LETTERS) / F.col("length"))), F.lit(1))
    part = F.pmod(F.xxhash64("word"), F.ceil(F.col("size") / limit)).cast("int")
    parted = placed.join(sizes, ["length", "classes"]).withColumn("part", part)
    entries = F.sort_array(F.collect_list(F.struct("word", "n")))
    packed = parted.groupBy("length", "classes", "part").agg(entries.alias("entries"))
    words = F.array_join("entries.word", "").alias("words")
    return packed.select(F.struct("length", "classes", "part", words, F.col("entries.n").alias("counts")).alias("block"))


def _neighbours() -> list[list[int]]:
    """Changes of the class counts by one edit to a word as long or one letter longer, each pair of blocks once."""
    unit = [[int(i == j) for j in range(CLASSES)] for i in range(CLASSES)]
    moves = [[a - b for a, b in zip(unit[i], unit[j], strict=True)] for i in range(CLASSES) for j in range(i)]
    return [[0] * CLASSES, *moves, *unit]


def near_words(words: DataFrame) -> DataFrame:
    """Per word with near words: how many (``n_near``) and the most frequent one (``top_word, top_n``)."""
    blocks = stored(_blocks(words), "word-blocks")
    changes = F.array(*[F.array(*[F.lit(c) for c in change]) for change in _neighbours()])
    reached = blocks.select("block", F.explode(changes).alias("change"))
    reached = reached.withColumn("meets", F.zip_with("block.classes", "change", lambda count, change: count + change))
    others = blocks.select(F.col("block").alias("other"), F.col("block.classes").alias("meets"))
    once = (F.col("block.classes") != F.col("other.classes")) | (F.col("block.part") <= F.col("other.part"))
    # The blocks are few bytes but much work: a set number of tasks keeps them from being merged into one.
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = reached.repartition(tasks, "meets").join(others, "meets").where(once).select("block", "other")
    compared = pairs.mapInArrow(_compare_blocks, NEAR)
    best = F.min(F.struct((-F.col("top_n")).alias("less"), "top_word"))
    return compared.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.less")).alias("top_n"), F.col("best.top_word").alias("top_word")
    )


def spelling_forms(docs: DataFrame) -> DataFrame:
    """Per word: ``n``, ``n_near``, its ``form`` (most frequent near word, if at least twice as frequent) and ``root``.

    The root is where following forms ends. Frequencies at least double with each
    step, so a chain is shorter than 64 words, and six rounds in which every word
    takes over its target's target reach all ends.
    """
    words = stored(word_counts(docs), "words")
    leads = F.col("top_n") >= 2 * F.col("n")
    forms = words.join(near_words(words), "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(leads, F.col("top_word")).alias("form"),
        F.when(leads, F.col("top_n")).alias("form_n"),
    )
    forms = stored(forms, "forms")
    links = forms.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(6):
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = stored(links.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return forms.join(links, "word", "left").withColumn("root", F.coalesce("root", "word"))
