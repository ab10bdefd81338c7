"""Toxicity from a lexicon that also catches misspelled terms.

The lexicon is learned from labelled documents: word stems that occur in many
different contexts of toxic text and hardly ever elsewhere. Its trie is
intersected with a Levenshtein automaton: one deterministic automaton accepts
every word that starts with a stem or is one edit away from it. All words of a
text run through it at once. Each find counts by how sure a sign it was in the
labelled documents; finds within quotation marks are judged apart from others.

Tasks count stems, contexts and finds; only the learned stems and their totals
reach the driver, never a text. Repeated rows count each time and get equal scores.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.bytetext import LOWER, Block, text_blocks
from ledgerflow.llm.language import held_out
from ledgerflow.llm.staging import read_documents, stored

CLEAN_DOCUMENTS, TOXIC_DOCUMENTS = 8000, 4000
MIN_STEM, MAX_STEM = 4, 14
MIN_CONTEXTS = 6
FUZZY_LENGTH = 5  # shorter stems are matched exactly
QUOTE_WINDOW = 48
BASE_CHANCE = 0.02

# Letters are bytes; those of other alphabets take part byte by byte.
_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])
# Marks that open or close a quotation, as UTF-8.
_QUOTES = [b'"', "“".encode(), "”".encode(), "„".encode(), "«".encode(), "»".encode()]


def letter_runs(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each maximal run of letters, never across rows."""
    solid = _LETTER[block.data]
    edge = np.zeros(len(solid) + 1, dtype=bool)
    edge[block.bounds] = True
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= ~solid[:-1] | edge[1:-1]
    closes[:-1] &= ~solid[1:] | edge[1:-1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


@dataclass
class LexiconAutomaton:
    """Transitions of the trie of ``terms`` crossed with one edit, over lower-cased bytes."""

    terms: list[bytes]
    kinds: np.ndarray = field(init=False)  # by byte: its number among the terms' bytes, 0 for others
    steps: np.ndarray = field(init=False)  # state x kind of byte
    found: np.ndarray = field(init=False)  # by state at a word's end: 0, or 1 + 2 * term + edits
    sure: np.ndarray = field(init=False)  # by state: the same, already certain before the word ends

    def __post_init__(self) -> None:
        used = sorted(set(b"".join(self.terms)))
        self.kinds = np.zeros(256, np.int32)
        self.kinds[used] = range(1, len(used) + 1)
        children: list[dict[int, int]] = [{}]
        ends: dict[int, int] = {}
        reach = [0]  # the longest term below each node: only long ones allow an edit
        for number, term in enumerate(self.terms):
            node = 0
            reach[0] = max(reach[0], len(term))
            for byte in term:
                if byte not in children[node]:
                    children.append({})
                    reach.append(0)
                    children[node][byte] = len(children) - 1
                node = children[node][byte]
                reach[node] = max(reach[node], len(term))
            ends[node] = number

        def closed(nodes: dict[int, int]) -> frozenset[tuple[int, int]]:
            """Add nodes reached by leaving out a letter."""
            full = dict(nodes)
            for node, edits in nodes.items():
                if edits == 0 and reach[node] >= FUZZY_LENGTH:
                    for child in children[node].values():
                        full.setdefault(child, 1)
            return frozenset(full.items())

        start = closed({0: 0})
        numbers, queue, rows, found, sure = {start: 1, frozenset(): 0}, [start], {0: np.zeros(len(used) + 1, np.int32)}, {0: 0}, {0: 0}
        while queue:
            state = queue.pop()
            own = numbers[state]
            exact = [ends[n] for n, e in state if e == 0 and n in ends]
            near = [ends[n] for n, e in state if e == 1 and n in ends and len(self.terms[ends[n]]) >= FUZZY_LENGTH]
            sure[own] = 1 + 2 * exact[0] if exact else 0
            found[own] = sure[own] or (2 + 2 * min(near) if near else 0)
            if exact:
                rows[own] = np.full(len(used) + 1, own, np.int32)
                continue
            usual: dict[int, int] = {}  # for bytes that no node continues with
            for node, edits in state:
                if edits == 0 and reach[node] >= FUZZY_LENGTH:
                    usual[node] = 1  # an extra letter
                    usual.update(dict.fromkeys(children[node].values(), 1))  # a wrong letter
            special = {byte for node, _ in state for byte in children[node]}
            row = np.zeros(len(used) + 1, np.int32)
            for byte in [None, *sorted(special)]:
                after = dict(usual)
                for node, edits in state if byte is not None else ():
                    if byte in children[node]:
                        child = children[node][byte]
                        after[child] = min(edits, after.get(child, 1))
                target = closed(after)
                if target not in numbers:
                    numbers[target] = len(numbers)
                    queue.append(target)
                if byte is None:
                    row[:] = numbers[target]
                else:
                    row[self.kinds[byte]] = numbers[target]
            rows[own] = row
        self.steps = np.stack([rows[i] for i in range(len(numbers))])
        self.found = np.array([found[i] for i in range(len(numbers))])
        self.sure = np.array([sure[i] for i in range(len(numbers))])

    def search(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words that match, by number, and their codes. Words leave once they cannot match."""
        words, states, at = np.arange(len(starts)), np.ones(len(starts), np.int32), 0
        hits, codes = [], []
        while len(words):
            done = (starts[words] + at >= ends[words]) | (self.sure[states] > 0)
            code = self.found[states[done]]
            hits.append(words[done][code > 0])
            codes.append(code[code > 0])
            words, states = words[~done], states[~done]
            states = self.steps[states, self.kinds[data[starts[words] + at]]]
            words, states = words[states > 0], states[states > 0]
            at += 1
        return np.concatenate(hits or [words]), np.concatenate(codes or [words])


USES = "toxic int, word binary, before long"


def _word_uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Different words of clean text, and different pairs of word and context (the word before) of toxic text."""
    for batch in batches:
        labels = batch.column(1).to_pylist()
        for block in text_blocks(batch.column(0)):
            starts, ends = letter_runs(block)
            rows = np.searchsorted(block.bounds, starts, side="right") - 1
            lower = LOWER[block.data].tobytes()
            uses, row, before = set(), -1, b""
            for start, end, own in zip(starts.tolist(), ends.tolist(), rows.tolist(), strict=True):
                word = lower[start:end]
                toxic = labels[block.first_row + own]
                if len(word) >= MIN_STEM:
                    uses.add((toxic, word, zlib.crc32(before if own == row else b"") if toxic else 0))
                row, before = own, word
            columns = list(zip(*uses, strict=True)) or [(), (), ()]
            kinds = (pa.int32(), pa.binary(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["toxic", "word", "before"])


def learn_terms(labelled: DataFrame) -> list[bytes]:
    """Stems that mark toxic text: many contexts there, next to none elsewhere. ``labelled`` has ``text, toxic``.

    Contexts and clean words are counted per stem in Spark; only stems that meet
    the rule are collected.
    """
    uses = stored(labelled.select("text", "toxic").mapInArrow(_word_uses, USES).distinct(), "word-uses")
    sizes = F.sequence(F.lit(MIN_STEM), F.least(F.length("word"), F.lit(MAX_STEM)))
    stems = uses.select("toxic", "before", F.explode(F.transform(sizes, lambda size: F.substring("word", 1, size))).alias("stem"))
    contexts = stems.where("toxic = 1").distinct().groupBy("stem").agg(F.count(F.lit(1)).alias("contexts"))
    contexts = contexts.where(F.col("contexts") >= MIN_CONTEXTS)
    clean = stems.where("toxic = 0").groupBy("stem").agg(F.count(F.lit(1)).alias("clean"))
    rare = F.coalesce("clean", F.lit(0)) * 20 <= F.col("contexts")
    support = {bytes(r["stem"]): r["contexts"] for r in contexts.join(clean, "stem", "left").where(rare).collect()}
    longest: dict[bytes, int] = defaultdict(int)
    for stem, count in support.items():
        longest[stem[:-1]] = max(longest[stem[:-1]], count)
    chosen: set[bytes] = set()
    for stem in sorted(support, key=lambda s: (len(s), s)):
        if longest[stem] < 0.8 * support[stem] and not any(stem[:size] in chosen for size in range(MIN_STEM, len(stem))):
            chosen.add(stem)
    return sorted(chosen)


def _quoted(data: np.ndarray, start: int, end: int, low: int, high: int) -> bool:
    """Whether a word stands between quotation marks nearby."""
    before = data[max(low, start - QUOTE_WINDOW) : start].tobytes()
    after = data[end : min(high, end + QUOTE_WINDOW)].tobytes()
    return any(before.count(mark) for mark in _QUOTES) and any(after.count(mark) for mark in _QUOTES)


@dataclass
class ToxicityModel:
    automaton: LexiconAutomaton
    chances: np.ndarray  # by code, then plain or quoted: how often such a find meant toxic

    def finds(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, code and whether quoted, of each lexicon find."""
        starts, ends = letter_runs(block)
        hits, codes = self.automaton.search(LOWER[block.data], starts, ends)
        rows = np.searchsorted(block.bounds, starts[hits], side="right") - 1
        spans = zip(starts[hits].tolist(), ends[hits].tolist(), block.bounds[rows].tolist(), block.bounds[rows + 1].tolist(), strict=True)
        return rows, codes, np.array([_quoted(block.data, *span) for span in spans], dtype=np.int64)

    def scores(self, block: Block) -> np.ndarray:
        """One minus the chance that none of a row's finds means toxic. Repeats of one find count once."""
        rows, codes, quoted = self.finds(block)
        distinct = np.unique(np.column_stack([rows, codes, quoted]), axis=0) if len(rows) else np.zeros((0, 3), np.int64)
        harmless = np.full(block.rows, np.log1p(-BASE_CHANCE))
        np.add.at(harmless, distinct[:, 0], np.log1p(-self.chances[distinct[:, 1], distinct[:, 2]]))
        return 1 - np.exp(harmless)


def train_toxicity(labelled: DataFrame, weights: tuple[float, float] = (1.0, 1.0)) -> ToxicityModel:
    """Learn from ``labelled`` (``text, toxic``). A clean and a toxic one count by ``weights``, to undo a sample's changed shares."""
    automaton = LexiconAutomaton(learn_terms(labelled))
    # Before any evidence: exact finds are likely toxic, misspelled ones less so, quoted ones mostly not.
    size = 2 * len(automaton.terms) + 2
    seen = np.full((size, 2), 2.0)
    bad = np.tile([1.4, 0.5], (size, 1))
    model = ToxicityModel(automaton, bad / seen)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(1).to_numpy(zero_copy_only=False)
            for block in text_blocks(batch.column(0)):
                rows, codes, quoted = model.finds(block)
                finds = np.unique(np.column_stack([rows, codes, quoted]), axis=0) if len(rows) else np.zeros((0, 3), np.int64)
                finds[:, 0] = labels[block.first_row + finds[:, 0]]
                kinds, totals = np.unique(finds, axis=0, return_counts=True)
                columns = [*kinds.astype(np.int64).T, totals.astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["toxic", "code", "quoted", "n"])

    finds = labelled.select("text", "toxic").mapInArrow(count, "toxic long, code long, quoted long, n long")
    for row in finds.groupBy("toxic", "code", "quoted").agg(F.sum("n").alias("n")).collect():
        seen[row["code"], row["quoted"]] += weights[row["toxic"]] * row["n"]
        bad[row["code"], row["quoted"]] += weights[row["toxic"]] * row["n"] * row["toxic"]
    model.chances = bad / seen
    return model


def labelled_texts(docs: DataFrame, labels: DataFrame, limits: tuple[int, int] = (CLEAN_DOCUMENTS, TOXIC_DOCUMENTS)) -> tuple[DataFrame, tuple[float, float]]:
    """``text, toxic`` of labelled documents that are not held out, chosen by hash, and the weights of both labels.

    Clean and toxic ones have a limit each, so that rare toxic text is not lost among clean text.
    """
    usable = labels.filter(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
    labelled = usable.groupBy("doc_id").agg((F.max("toxic") != 0).cast("int").alias("toxic"))
    totals = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    clean, toxic = (labelled.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id")).limit(limits[label]) for label in (0, 1))
    texts = docs.select("doc_id", "text").filter(F.col("text").isNotNull()).join(F.broadcast(clean.union(toxic)), "doc_id")
    stands_for = [max(1.0, totals.get(label, 0) / limits[label]) for label in (0, 1)]
    weights = stands_for[0] / min(stands_for), stands_for[1] / min(stands_for)
    return stored(texts.select("text", "toxic"), "labelled-texts"), weights


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text. Null and empty texts get the base chance."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                ids = batch.column(0).slice(block.first_row, block.rows)
                yield pa.RecordBatch.from_arrays([ids, pa.array(model.scores(block))], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def scored_toxicity_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learned from the labelled documents that are not held out."""
    docs, labels = read_documents(spark, tables_dir), read_documents(spark, tables_dir, "labels")
    scored = score_toxicity(docs, train_toxicity(*labelled_texts(docs, labels)))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
