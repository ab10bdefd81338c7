"""Spelling variants against a comparison of all pairs; the words are made up for the tests."""

import random
from collections import Counter

import numpy as np

from ledgerflow.llm import spellings

DOCUMENT = "doc_id long, text string, word string, n long, part int"


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts: dict) -> dict:
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= 2 * words[word]:
            forms[word] = best
    result = {}
    for word, n in words.items():
        root = word
        while root in forms:
            root = forms[root]
        result[word] = (n, len(near[word]), forms.get(word), words.get(forms.get(word)), root)
    return result


def found(spark, texts) -> dict:
    docs = spark.createDataFrame([(i, text, "x", 1, 7) for i, text in enumerate(texts)], DOCUMENT).repartition(3)
    rows = spellings.spelling_forms(docs).collect()
    assert len({r["word"] for r in rows}) == len(rows)
    return {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in rows}


def test_forms_match_all_pairs(spark):
    source = random.Random(3)
    words = ["".join(source.choice("abé") for _ in range(source.randint(4, 7))) for _ in range(150)]
    long = "ab" * 3000
    words += [long, long + "a", long[:-1]]
    counts = Counter({word: source.choice([1, 2, 3, 3, 5, 7, 12, 30]) for word in words})
    counts[long] = 9
    tokens = [word.upper() if word.isascii() and n % 2 else word for n, word in enumerate(counts.elements())]
    source.shuffle(tokens)
    texts = [" ".join(tokens[i::9]) for i in range(9)] + [None, "", "12 ... 漢字"]
    assert found(spark, texts) == expected(counts)


def test_a_chain_of_forms_ends_at_its_root(spark):
    words = ["kanala", "kanale", "kanare", "kamare", "tamare"]
    text = " ".join(word for step, word in enumerate(words) for _ in range(3 * 2**step))
    forms = found(spark, [text])
    assert forms["kanala"] == (3, 1, "kanale", 6, "tamare")
    assert {f[4] for f in forms.values()} == {"tamare"}


def test_blocks_of_very_different_words_have_no_near_pairs():
    letters = np.frombuffer(b"abcdefghijkl", np.uint8).reshape(2, 6)
    left, right = spellings.near_pairs(letters, letters)
    assert len(left) == len(right) == 0


def test_no_words_give_no_rows(spark):
    assert found(spark, []) == {}
    assert found(spark, [None, "abcde abcde", "one two"]) == {}
