"""Find personal data: exact patterns, and a character tagger for what they miss.

The patterns give the certain spans. A bidirectional LSTM with a conditional
random field on top learns from such labelled spans, in their own context, also
with rewritten separators, and finds numbers and addresses written in ways that
no pattern lists. Long texts are cut into overlapping windows; where windows
disagree, each character takes its tag from the window it is most central in.
Only windows with a digit or an at sign can hold any of these kinds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.bytetext import release_free_memory
from ledgerflow.llm.staging import read_documents

KINDS = ("email", "ip", "card", "phone")
TRAINING_DOCUMENTS = 2000
WINDOW, STRIDE = 64, 32
HIDDEN, EMBEDDING = 16, 10

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SIGN = re.compile("[0-9@]")
_NOT_DIGIT = re.compile("[^0-9]")

Span = tuple[int, int, int]  # number of the kind, start, end


def _passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans of the exact patterns, leftmost first within each kind; time grows with the text only."""
    spans, end = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            spans.append((0, start, end))
        at = text.find("@", max(end, at + 1))
    if not _SIGN.search(text):
        return spans
    for found in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found[0].split(".")):
            spans.append((1, *found.span()))
    for found in _CARD.finditer(text):
        if found.end() - found.start() >= 16:
            digits = _NOT_DIGIT.sub("", found[0])
            if 16 <= len(digits) <= 19 and _passes_luhn(digits):
                spans.append((2, *found.span()))
    for found in _PHONE.finditer(text):
        if 8 <= len(_NOT_DIGIT.sub("", found[0])) <= 15:
            spans.append((3, *found.span()))
    return spans


# Characters as the tagger sees them: one class per letter-like group and per mark.
_CLASSES = {c: i for i, c in enumerate("@.+-() /,:;\n_[]\"'=", 6)}
SYMBOLS = 6 + len(_CLASSES)


def _class_of(c: str) -> int:
    if c in _CLASSES:
        return _CLASSES[c]
    if "0" <= c <= "9":
        return 1
    if c.isupper():
        return 2
    return (3 if c < "\x80" else 4) if c.isalpha() else 5


def character_classes(text: str) -> np.ndarray:
    return np.array([_class_of(c) for c in text], dtype=np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


TAGS = 1 + 2 * len(KINDS)  # outside, then begin and inside of each kind


@dataclass
class Tagger:
    """Weights: character embedding, one LSTM per direction, tag scores, tag transitions."""

    embedding: np.ndarray
    inputs: np.ndarray  # direction x EMBEDDING x 4 HIDDEN
    loops: np.ndarray  # direction x HIDDEN x 4 HIDDEN
    biases: np.ndarray  # direction x 4 HIDDEN
    output: np.ndarray  # 2 HIDDEN x TAGS
    output_bias: np.ndarray
    transitions: np.ndarray  # from tag x to tag

    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, self.inputs, self.loops, self.biases, self.output, self.output_bias, self.transitions]

    def states(self, windows: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states of both directions, time x window x 2 HIDDEN, and what training needs of each step."""
        count, length = windows.shape
        states, tape = np.zeros((length, count, 2 * HIDDEN)), []
        for way in range(2):
            table = self.embedding @ self.inputs[way] + self.biases[way]
            hidden = cell = np.zeros((count, HIDDEN))
            for time in range(length) if way == 0 else range(length - 1, -1, -1):
                gates = table[windows[:, time]] + hidden @ self.loops[way]
                opened = _sigmoid(gates[:, : 3 * HIDDEN])
                new, before, previous = np.tanh(gates[:, 3 * HIDDEN :]), cell, hidden
                cell = opened[:, HIDDEN : 2 * HIDDEN] * cell + opened[:, :HIDDEN] * new
                shown = np.tanh(cell)
                hidden = opened[:, 2 * HIDDEN :] * shown
                states[time, :, way * HIDDEN : (way + 1) * HIDDEN] = hidden
                tape.append((way, time, opened, new, before, previous, shown))
        return states, tape

    def decode(self, windows: np.ndarray) -> np.ndarray:
        """The best tag sequence of each window (Viterbi)."""
        scores = self.states(windows)[0] @ self.output + self.output_bias
        best, back = scores[0], []
        for time in range(1, len(scores)):
            paths = best[:, :, None] + self.transitions
            back.append(paths.argmax(axis=1))
            best = paths.max(axis=1) + scores[time]
        tags = [best.argmax(axis=1)]
        for step in reversed(back):
            tags.append(np.take_along_axis(step, tags[-1][:, None], axis=1)[:, 0])
        return np.stack(tags[::-1], axis=1)

    def gradients(self, windows: np.ndarray, tags: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean negative log-likelihood of the tag sequences."""
        count, length = windows.shape
        states, tape = self.states(windows)
        scores = states @ self.output + self.output_bias
        forward, backward = [scores[0]], [np.zeros_like(scores[0])]
        for time in range(1, length):
            forward.append(_log_sum(forward[-1][:, :, None] + self.transitions, 1) + scores[time])
        for time in range(length - 1, 0, -1):
            backward.append(_log_sum(self.transitions + (backward[-1] + scores[time])[:, None, :], 2))
        backward.reverse()
        total = _log_sum(forward[-1], 1)
        error = np.exp(np.stack(forward) + np.stack(backward) - total[:, None])
        moves = np.zeros_like(self.transitions)
        for time in range(1, length):
            joint = forward[time - 1][:, :, None] + self.transitions + (scores[time] + backward[time])[:, None, :]
            moves += np.exp(joint - total[:, None, None]).sum(axis=0)
        np.subtract.at(moves, (tags[:, :-1], tags[:, 1:]), 1)
        error[np.arange(length)[:, None], np.arange(count), tags.T] -= 1
        error /= count
        result = [np.zeros_like(p) for p in self.parameters()]
        result[4] = np.einsum("tnh,tnk->hk", states, error)
        result[5], result[6] = error.sum(axis=(0, 1)), moves / count
        back = error @ self.output.T
        carried = {way: (np.zeros((count, HIDDEN)), np.zeros((count, HIDDEN))) for way in range(2)}
        for way, time, opened, new, before, previous, shown in reversed(tape):
            hidden, cell = carried[way]
            hidden = hidden + back[time, :, way * HIDDEN : (way + 1) * HIDDEN]
            enter, keep, show = (opened[:, i * HIDDEN : (i + 1) * HIDDEN] for i in range(3))
            cell = cell + hidden * show * (1 - shown**2)
            gates = np.concatenate(
                [cell * new * enter * (1 - enter), cell * before * keep * (1 - keep), hidden * shown * show * (1 - show), cell * enter * (1 - new**2)], axis=1
            )
            carried[way] = gates @ self.loops[way].T, cell * keep
            seen = windows[:, time]
            result[1][way] += self.embedding[seen].T @ gates
            result[2][way] += previous.T @ gates
            result[3][way] += gates.sum(axis=0)
            np.add.at(result[0], seen, gates @ self.inputs[way].T)
        return result


def train_tagger(windows: np.ndarray, tags: np.ndarray, steps: int = 150, rate: float = 0.02, seed: int = 3) -> Tagger:
    random = np.random.default_rng(seed)
    tagger = Tagger(
        random.normal(0, 0.5, (SYMBOLS, EMBEDDING)),
        random.normal(0, 0.3, (2, EMBEDDING, 4 * HIDDEN)),
        random.normal(0, 0.2, (2, HIDDEN, 4 * HIDDEN)),
        np.zeros((2, 4 * HIDDEN)),
        random.normal(0, 0.2, (2 * HIDDEN, TAGS)),
        np.zeros(TAGS),
        np.zeros((TAGS, TAGS)),
    )
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in tagger.parameters()]
    for step in range(1, steps + 1):
        chosen = random.integers(0, len(windows), 96)
        for parameter, gradient, (mean, square) in zip(tagger.parameters(), tagger.gradients(windows[chosen], tags[chosen]), moments, strict=True):
            gradient = np.clip(gradient, -1, 1)
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            parameter -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return tagger


def _rewritten(kind: int, value: str, random: np.random.Generator) -> str:
    """The same value with other separators, as people also write it."""
    choice = int(random.integers(0, 4))
    if kind == 0:
        return value.replace("@", ["@", "@", " @ ", "(@)"][choice])
    digits = _NOT_DIGIT.sub("", value)
    if kind == 2:
        return [value, ".", "/", "-"][choice].join(digits[i : i + 4] for i in range(0, len(digits), 4)) if choice else value
    if kind == 3:
        return [value, value.lstrip("+"), value.replace(" ", "/"), "00" + value[1:]][choice]
    return value


def training_windows(texts: list[str], seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Windows with their tags: around labelled spans, rewritten at times, and around other digits."""
    random = np.random.default_rng(seed)
    windows, tags = [], []
    for text in texts:
        spans = pattern_spans(text)
        taken = [(s, e) for _, s, e in spans]
        others = [m.start() for m in _SIGN.finditer(text) if not any(s <= m.start() < e for s, e in taken)]
        picks = [*spans, *((-1, at, at) for at in others[:: max(1, len(others) // 3)][:3])]
        for kind, start, end in picks:
            value = _rewritten(kind, text[start:end], random) if kind >= 0 else ""
            before = int(random.integers(0, max(1, WINDOW - len(value))))
            piece = text[max(0, start - before) : start]
            after = text[end : end + WINDOW]
            tag = np.zeros(len(piece) + len(value) + len(after), dtype=np.int64)
            for other, s, e in spans:
                shift = len(piece) - start if e <= start else len(piece) + len(value) - end
                if (e <= start or s >= end) and s + shift >= 0:
                    tag[s + shift : e + shift] = 2 + 2 * other
                    tag[s + shift : s + shift + 1] = 1 + 2 * other
            if kind >= 0:
                tag[len(piece) : len(piece) + len(value)] = 2 + 2 * kind
                tag[len(piece)] = 1 + 2 * kind
            row = np.zeros(WINDOW, dtype=np.int64)
            codes = character_classes((piece + value + after)[:WINDOW])
            row[: len(codes)] = codes
            windows.append(row)
            tags.append(np.pad(tag[:WINDOW], (0, max(0, WINDOW - len(tag)))))
    return np.array(windows), np.array(tags)


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """Spans that the tagger finds in whole texts, from overlapping windows."""
    starts, owners = [], []
    for number, text in enumerate(texts):
        own = {max(0, m.start() // STRIDE - back) * STRIDE for m in _SIGN.finditer(text) for back in (0, 1)}
        starts += sorted(own)
        owners += [number] * len(own)
    tags: list[dict[int, tuple[int, int]]] = [{} for _ in texts]
    for at in range(0, len(starts), 2048):
        part = list(zip(owners[at : at + 2048], starts[at : at + 2048], strict=True))
        windows = np.zeros((len(part), WINDOW), dtype=np.int64)
        for row, (owner, start) in enumerate(part):
            codes = character_classes(texts[owner][start : start + WINDOW])
            windows[row, : len(codes)] = codes
        decoded = tagger.decode(windows)
        for row, place in np.argwhere(decoded > 0).tolist():
            owner, start = part[row]
            if start + place < len(texts[owner]):
                _vote(tags[owner], start + place, place, int(decoded[row, place]))
        # A central "outside" outvotes a tag given near another window's edge.
        for row, (owner, start) in enumerate(part):
            for place in np.flatnonzero(decoded[row] == 0).tolist():
                if start + place in tags[owner]:
                    _vote(tags[owner], start + place, place, 0)
    result = []
    for found in tags:
        spans: list[Span] = []
        for at in sorted(found):
            tag = found[at][1]
            if tag:
                kind = (tag - 1) // 2
                if spans and spans[-1][0] == kind and spans[-1][2] == at and tag % 2 == 0:
                    spans[-1] = (kind, spans[-1][1], at + 1)
                else:
                    spans.append((kind, at, at + 1))
        result.append(spans)
    return result


def _vote(tags: dict[int, tuple[int, int]], at: int, place: int, tag: int) -> None:
    central = min(place, WINDOW - 1 - place)
    if central > tags.get(at, (-1, 0))[0]:
        tags[at] = central, tag


def _plausible(kind: int, value: str) -> bool:
    """Whether a tagged span has the makings of its kind."""
    digits = len(_NOT_DIGIT.sub("", value))
    if kind == 0:
        return "@" in value and "." in value and len(value) >= 6
    return value[:1] != " " and value[-1:].isdigit() and (4 <= digits <= 12, 13 <= digits <= 19, 8 <= digits <= 15)[kind - 1]


def private_spans(texts: list[str], tagger: Tagger | None) -> tuple[list[list[Span]], list[list[Span]]]:
    """Each text's pattern spans, and those together with the tagger's further ones."""
    base = [pattern_spans(text) for text in texts]
    if tagger is None:
        return base, base
    every = []
    for text, certain, tagged in zip(texts, base, tagged_spans(texts, tagger), strict=True):
        more = [s for s in tagged if _plausible(s[0], text[s[1] : s[2]]) and not any(s[1] < e and b < s[2] for _, b, e in certain)]
        every.append(sorted(certain + more))
    return base, every


def fit_tagger(docs: DataFrame, limit: int = TRAINING_DOCUMENTS) -> Tagger | None:
    """Train on at most ``limit`` documents that hold labelled spans, chosen by hash. None if there are none."""
    likely = docs.filter(F.col("text").rlike(r"@[A-Za-z0-9-]+\.|[0-9]\.[0-9]+\.[0-9]+\.[0-9]|[0-9]{16}|\+[0-9]"))
    rows = likely.select("text", F.xxhash64("text").alias("draw")).orderBy("draw").limit(limit).collect()
    windows, tags = training_windows([r["text"] for r in rows])
    return train_tagger(windows, tags) if len(windows) else None


def _in_parts(batch: pa.RecordBatch, rows: int = 200) -> Iterator[pa.RecordBatch]:
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)
    release_free_memory()


def find_private_data(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """``doc_id``, ``certain`` (pattern spans) and ``spans`` (all), each an array of kind, start, end in characters.

    Null texts are empty and have no spans. Every row is searched by itself.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))

    def as_array(rows: list[list[Span]]) -> pa.Array:
        return pa.array([[{"kind": k, "start": s, "end": e} for k, s, e in sorted(spans)] for spans in rows], kind)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _in_parts(batch):
                base, every = private_spans([t or "" for t in part.column(1).to_pylist()], tagger)
                yield pa.RecordBatch.from_arrays([part.column(0), as_array(base), as_array(every)], names=["doc_id", "certain", "spans"])

    spans = "array<struct<kind:int,start:int,end:int>>"
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {key}, certain {spans}, spans {spans}")


def redact(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind, as ``<EMAIL>``. Other columns stay."""

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index("text")
            for part in _in_parts(batch):
                texts = part.column(place).to_pylist()
                _, every = private_spans([t or "" for t in texts], tagger)
                for row, spans in enumerate(every):
                    pieces, at = [], 0
                    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
                        if end > at:
                            pieces += [texts[row][at : max(start, at)], f"<{KINDS[kind].upper()}>" if start >= at else ""]
                            at = end
                    if spans:
                        texts[row] = "".join(pieces) + texts[row][at:]
                yield part.set_column(place, part.schema.field(place), pa.array(texts, part.schema.field(place).type))

    return docs.mapInArrow(replace, docs.schema)


def _listing(column: str) -> Column:
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(column, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def _spans_of_kind(column: str, number: int) -> Column:
    # A second parameter, even with a default, would receive the span's index.
    return F.size(F.filter(column, lambda s: s["kind"] == number)).cast("long")


def private_data_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's personal data: counts and a checksum of the pattern spans, and a list of all spans."""
    docs = read_documents(spark, tables_dir)
    found = find_private_data(docs, fit_tagger(docs))
    counts = [_spans_of_kind("certain", number).alias(f"n_{kind}") for number, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listing("certain"), 256).alias("base_sha256"), _listing("spans").alias("spans"))
