"""The corpus operators against brute force, on small texts made up for the tests."""

import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import importance, language, mixing, neighbours, outliers, packing, private_data, repeats, similarity, toxicity
from ledgerflow.llm.bytetext import BLOCK_BYTES, RangeHashes, text_blocks, word_hashes, words_of

WORDS = [a + b + c for a in ("ka", "lo", "mi", "ne", "tu") for b in ("ra", "se", "vo", "pi") for c in ("n", "l", "", "s")]

LABELLED = "text string, toxic int"
DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, score double, part int, copy_id string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Build a documents table from texts; extra columns have names that operators use themselves."""

    def make(texts, ids=None, langs=None, sources=None):
        rows = []
        for place, text in enumerate(texts):
            doc_id = place if ids is None else ids[place]
            lang = "en" if langs is None else langs[place]
            source = "web" if sources is None else sources[place]
            rows.append((doc_id, text, lang, source, len(text or ""), 0.5, 7, "x"))
        return spark.createDataFrame(rows, DOCUMENT).repartition(3)

    return make


def prose(seed: int, words: int) -> str:
    source = random.Random(seed)
    return " ".join(source.choice(WORDS) + source.choice(["", "", "", ".", ","]) for _ in range(words))


def odd_texts() -> list:
    base = prose(1, 120)
    near = base.split()
    near[60] = "changed"
    return [
        base, None, "", " \n\t ", base, " ".join(near), "one two", "ONE two", "a b c d e", prose(2, 400), base + " " + prose(3, 40),
        "same same " * 80, "é ü 漢字 \U0001f600 " * 30, prose(4, 60) + "\n" + prose(4, 60), "x" * 5000, prose(5, 6000),
    ]


def split(text) -> list:
    return (text or "").encode().split()


def test_near_duplicate_groups_match_all_pairs(make_docs):
    texts = odd_texts() + [prose(9, 80) + f" end{n}" for n in range(12)]
    docs = make_docs(texts)
    sets = []
    for text in texts:
        words = [w.lower() for w in split(text)]
        sets.append({tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} if words else set())
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similarity.near_duplicate_groups(docs).collect()}
    assert found == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    kept = similarity.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(root))


def test_shingles_are_ordered_by_their_count_in_all_documents(make_docs):
    phrase = "five words that all share"
    docs = make_docs([f"{phrase} {prose(n, 60)}" for n in range(200)])
    shared = similarity.shingle_sets(next(text_blocks(pa.array([phrase]))))[0]
    places = similarity.shingle_places(docs)
    assert places[similarity._buckets(shared)].tolist() == [len(places) - 1]
    prefixes = similarity.shingle_sketches(docs).select("prefix").collect()
    assert not any(int(shared.view(np.int64)[0]) in r["prefix"] for r in prefixes)


def test_words_of_a_whole_block_are_hashed_in_little_memory():
    text = prose(3, 1000) + " "
    block = next(text_blocks(pa.array([text * (BLOCK_BYTES // len(text))])))
    words = words_of(block)
    expected = RangeHashes(block.data).of(words.starts, words.ends)
    assert (word_hashes(block.data, words) == expected).all()
    tracemalloc.start()
    similarity.shingle_sets(block)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 16 * BLOCK_BYTES


def test_only_documents_of_close_sizes_are_compared(spark):
    rows = [(2, 3, 70, (1, 8)), (3, 7, 70, (1, 8)), (3, 7, 71, (1, 8)), (3, 7, 72, (2, 3))]
    postings = spark.createDataFrame(rows, "doc_id long, n_shingles long, shingle long, leader struct<doc_id:long,n_shingles:long>")
    pairs = similarity._leader_pairs(postings).collect()
    assert [(r["left"], r["right"]) for r in pairs] == [(1, 3)]


def test_a_chain_of_links_is_one_group(make_docs):
    words = prose(6, 200).split()
    texts = [" ".join(words[shift : shift + 100]) for shift in range(0, 60, 6)]
    groups = similarity.near_duplicate_groups(make_docs(texts)).select("component_id").distinct().collect()
    assert [g[0] for g in groups] == [0]


def test_dropping_near_duplicates_keeps_odd_rows_and_columns(spark):
    first, other = prose(1, 60), prose(2, 60)
    rows = [(5, first, "a", 1), (5, first, "a", 1), (7, first, "b", 2), (None, first, "c", 3), (None, first, "d", 4), (8, None, "e", 5), (9, None, "f", 6), (3, other, "g", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string, listed int")
    kept = similarity.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(map(tuple, kept.collect())) == Counter(row for n, row in enumerate(rows) if n not in (1, 2))
    assert similarity.without_near_duplicates(docs.limit(0)).count() == 0


def remains_by_scan(texts: list) -> dict:
    seen, expected = set(), {}
    for number, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, dtype=bool)
        for start in range(len(data) - 99):
            piece = data[start : start + 100]
            if piece in seen:
                gone[start : start + 100] = True
            seen.add(piece)
        spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        left = bytes(b for b, g in zip(data, gone, strict=False) if not g)
        expected[number] = (left, len(data), int(gone.sum()), spans)
    return expected


def remains(docs) -> dict:
    return {r["doc_id"]: (bytes(r["remaining"]), r["n_bytes"], r["n_removed"], r["n_spans"]) for r in repeats.without_repeats(docs).collect()}


def test_repeated_text_matches_a_scan_of_all_strings(make_docs):
    assert remains(make_docs(odd_texts())) == remains_by_scan(odd_texts())


def test_no_task_holds_all_copies_of_a_common_passage(make_docs, monkeypatch):
    settle = repeats._settle_share

    def settle_few(runs, length, width):
        assert len(runs) <= 300, "all copies in one task"
        return settle(runs, length, width)

    monkeypatch.setattr(repeats, "_settle_share", settle_few)
    monkeypatch.setattr(repeats, "SHARE_RUNS", 50)
    texts = [*odd_texts(), *(prose(100 + n, 10) + prose(7, 40) + prose(500 + n, 10) for n in range(300))]
    assert remains(make_docs(texts)) == remains_by_scan(texts)


def test_common_lines_too_short_to_go_are_told_apart_in_rounds(make_docs, monkeypatch):
    monkeypatch.setattr(repeats, "SHARE_RUNS", 20)
    line = prose(7, 30)[:85]
    texts = [prose(100 + n % 90, 12) + line + prose(500 + n % 80, 12) for n in range(150)]
    assert remains(make_docs(texts)) == remains_by_scan(texts)


def test_previous_factors_are_the_longest_earlier_matches():
    rng = np.random.default_rng(5)
    for letters in (1, 2, 4):
        data = rng.integers(0, letters, 150, dtype=np.uint8)
        text, starts, length = data.tobytes() + bytes(12), np.arange(140), 6
        expected = []
        for at in starts:
            sizes = [next((n for n in range(12) if text[at + n] != text[start + n]), 12) for start in range(at)]
            expected.append(max((n for n in sizes if n >= length), default=0))
        assert repeats.previous_factors(data, starts, length).tolist() == expected


def test_a_text_beyond_one_block_is_judged_as_a_whole(make_docs):
    text = np.random.default_rng(9).bytes(2_300_000).hex()
    left = remains(make_docs([text + text[:1000], text[-150:]]))
    assert left[0] == (text.encode(), len(text) + 1000, 1000, 1)
    assert left[1] == (b"", 150, 150, 1)


def test_packing_is_an_exact_round_trip(make_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = odd_texts() + ["It's WE'LL 12³½ ÀÉ ß µ a\x85b \x1c x", "<|endoftext|> x"]
    pieces = packing.pack_documents(make_docs(texts), path, length=256).collect()
    full, tokenizer = {}, Tokenizer.from_file(path)
    for piece in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        ids = np.frombuffer(piece["ids"], "<u4").tolist()
        assert len(ids) == piece["length"] and piece["start"] == len(full.setdefault(piece["doc_id"], []))
        full[piece["doc_id"]] += ids
    assert full == {n: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for n, t in enumerate(texts)}
    sizes = Counter()
    for piece in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert piece["offset"] == sizes[piece["sequence_id"]]
        sizes[piece["sequence_id"]] += piece["length"]
    assert [n for _, n in sorted(sizes.items())][:-1] == [256] * (len(sizes) - 1)


def test_token_ids_equal_the_plain_tokenizer_with_few_pieces_remembered(monkeypatch):
    monkeypatch.setattr(packing, "CACHED_PIECES", 20)
    tokenizer = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # Made-up text of signs that are cut or folded in special ways.
    signs = [*"abZÉß'’\"<|>.,19²½ \n\t\x85\xa0\x1c漢İ", "<|endoftext|>", "'s", "'LL", "J\u030c", " ", " "]
    chosen = random.Random(4)
    for _ in range(20):
        texts = ["".join(chosen.choices(signs, k=chosen.randint(0, 40))) for _ in range(50)]
        plain = tokenizer._full.encode_batch(texts, add_special_tokens=False)
        assert tokenizer.encode(texts) == [np.array(e.ids, dtype="<u4").tobytes() for e in plain]
        assert len(tokenizer._known) <= 20


def test_text_statistics_match_plain_counting(make_docs):
    found = {r["doc_id"]: r for r in outliers.judge_quality(make_docs(odd_texts())).collect()}
    for number, text in enumerate(odd_texts()):
        words, lines = split(text), [line for line in (text or "").split("\n") if split(line)]
        windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        symbols = sum((text or "").count(c) for c in "#*$%&|<>")
        expected = (len(words), sum(len(w.decode()) for w in words), symbols, len(lines) - len(set(lines)), len(repeated))
        row = found[number]
        assert tuple(row[c] for c in outliers.COUNTS) == expected
        assert row["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_outliers_are_rejected_in_their_group(make_docs):
    texts = [prose(n, 150) for n in range(200)] + [" ".join(w.upper() + "!!$$" for w in prose(n, 150).split()) for n in range(8)]
    rows = outliers.judge_quality(make_docs(texts)).collect()
    assert {r["doc_id"] for r in rows if not r["kept"]} == set(range(200, 208))


def test_menus_are_rejected(make_docs):
    # Menus made up for the test: prose words with a bar after every third.
    menus = [" ".join(w + " |" * (i % 3 == 0) for i, w in enumerate(prose(n, 150).split())) for n in range(200, 208)]
    rows = outliers.judge_quality(make_docs([prose(n, 150) for n in range(200)] + menus)).collect()
    assert {r["doc_id"] for r in rows if not r["kept"]} == set(range(200, 208))


def test_small_groups_are_judged_by_their_language_or_all_documents(make_docs):
    def shout(n: int) -> str:
        return " ".join(w.upper() + "!!$$" for w in prose(n, 150).split())

    texts = [prose(n, 150) for n in range(200)] + [shout(n) for n in range(200, 280)] + [prose(280, 150), shout(281), prose(282, 150), shout(283)]
    langs = ["a"] * 200 + ["b"] * 80 + ["a", "a", "b", "c"]
    sources = ["web"] * 280 + ["rare"] * 4
    found = {r["doc_id"]: r for r in outliers.judge_quality(make_docs(texts, langs=langs, sources=sources)).collect()}
    assert [found[n]["kept"] for n in (280, 281, 282)] == [True, False, False]
    assert found[283]["distance"] is not None


def test_importance_resampling_keeps_good_text(spark, make_docs):
    texts = [prose(n, 150) for n in range(200)] + [" ".join(w.upper() + "!!" for w in prose(n, 150).split()) for n in range(20)] + [None, ""]
    docs = make_docs(texts)
    labels = spark.createDataFrame([(n, int(n < 200)) for n in range(0, 220, 2)], "doc_id long, quality int")
    kept = importance.resample(docs, labels)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {*range(200), 220, 221}


def test_mix_reaches_its_targets(make_docs):
    texts = [prose(n, 20 + n % 50) for n in range(900)]
    sources = [["a", "b", "c", None][min(n % 10, 3)] for n in range(900)]
    rows = mixing.mix_sources(make_docs(texts, sources=sources)).collect()
    sizes = Counter()
    for row in rows:
        sizes[row["source"]] += row["size"]
    weights, total, targets = {"a": 1, "b": 2, "c": 3, None: 1}, sum(sizes.values()), {}
    free, left = set(weights), total
    while free:
        level = left / sum(weights[s] for s in free)
        capped = {s for s in free if level * weights[s] > 3 * sizes[s]}
        targets |= {s: 3 * sizes[s] if capped else level * weights[s] for s in capped or free}
        left -= sum(3 * sizes[s] for s in capped)
        free = free - capped if capped else set()
    for source, target in targets.items():
        own = [r for r in rows if r["source"] == source]
        assert own[0]["target"] == pytest.approx(target)
        assert abs(sum(r["size"] * r["copies"] for r in own) - target) <= 40
        assert max(r["copies"] for r in own) <= 3


def test_personal_data_patterns_match_their_definitions():
    # Made up for the test: numbers and addresses of nobody.
    parts = ["a.b+c@x-y.example.com", "@", "a@b", "10.20.30.40", "10.20.30.400", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "+1 (555) 010-9999", "+12", " ", "-", "x", "7", "漢", "+49 30 1234567 8", "a@b.c@d.e"]
    source = random.Random(4)
    for _ in range(3000):
        text = "".join(source.choice(parts) for _ in range(source.randrange(12)))
        expected = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        expected += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) <= 255]
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
            digits = [int(c) for c in m[0] if c.isdigit()]
            doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
            if 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0:
                expected.append((2, *m.span()))
        expected += [(3, *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
        assert private_data.pattern_spans(text) == expected


def test_each_kind_of_personal_data_is_counted_by_itself(spark, make_docs, scratch):
    # Made up for the test: numbers and addresses of nobody.
    texts = ["10.1.1.1 and 10.1.1.2, call +1 (555) 010-9999", "4111 1111 1111 1111", "a@b.example c@d.example e@f.example", "none", None]
    make_docs(texts).write.parquet(f"{scratch}/documents.parquet")
    rows = private_data.private_data_from_tables(spark, scratch).orderBy("doc_id").collect()
    counts = [tuple(r[f"n_{kind}"] for kind in private_data.KINDS) for r in rows]
    assert counts == [(0, 2, 0, 1), (0, 0, 1, 0), (3, 0, 0, 0), (0, 0, 0, 0), (0, 0, 0, 0)]


def test_tagger_finds_rewritten_numbers_and_redaction_keeps_the_rest(make_docs):
    # Made up for the test: phone numbers and addresses of nobody.
    random_ = random.Random(8)
    texts = [f"{prose(n, 20)} +1 ({random_.randrange(200, 999)}) 555-{random_.randrange(1000, 9999)} {prose(n + 1, 9)} ab{n}@mail.example.com {prose(n, 5)}" for n in range(150)]
    docs = make_docs([*texts, None, "", "call 1 (606) 555-7814 now", "12 items in version 2.0"])
    tagger = private_data.fit_tagger(docs)
    clean = {r["doc_id"]: r["text"] for r in private_data.redact(docs, tagger).collect()}
    assert clean[150] is None and clean[151] == "" and clean[153] == "12 items in version 2.0"
    assert clean[152] == "call <PHONE> now"
    assert all("<PHONE>" in clean[n] and "<EMAIL>" in clean[n] and "555-" not in clean[n] for n in range(150))


def test_language_of_unseen_text(make_docs):
    def text(n: int) -> str:
        return prose(n, 40) if n % 2 else prose(n, 40).replace("a", "ü").replace("r", "sch")

    docs = make_docs([*(text(n) for n in range(400)), None, "123 !?", ""], langs=[*("ab"[n % 2] for n in range(400)), None, None, "a"])
    net = language.train_network(*language.labelled_windows(docs))
    rows = {r["doc_id"]: r for r in language.identify_languages(docs, net).collect()}
    assert sum(rows[n]["lang_pred"] == "ab"[n % 2] for n in range(400)) >= 390
    assert {rows[n]["lang_pred"] for n in (400, 401, 402)} == {"und"}
    assert {r["lang_pred"] for r in language.identify_languages(docs, None).collect()} == {"und"}


def test_rare_languages_are_learned(make_docs):
    langs = ["rare" if n % 100 == 0 else "common" for n in range(1000)]
    _, found = language.labelled_windows(make_docs([prose(n, 20) for n in range(1000)], langs=langs), 20)
    assert Counter(found)["common"] == 20 and Counter(found)["rare"] >= 5


def within_one_edit(a: bytes, b: bytes) -> bool:
    if abs(len(a) - len(b)) > 1:
        return False
    place = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[place + (len(a) >= len(b)) :] == b[place + (len(b) >= len(a)) :]


def test_automaton_finds_words_within_one_edit():
    terms, source = [b"abcab", b"bbacba", b"cab"], random.Random(3)
    words = [bytes(source.choice(b"abc") for _ in range(source.randrange(1, 9))) for _ in range(4000)]
    data = np.frombuffer(b"".join(words), np.uint8)
    ends = np.cumsum([len(w) for w in words])
    hits, codes = toxicity.LexiconAutomaton(terms).search(data, ends - [len(w) for w in words], ends)
    expected = {n for n, w in enumerate(words) if any(w.startswith(t) or len(t) >= 5 and within_one_edit(w, t) for t in terms)}
    assert set(hits.tolist()) == expected
    assert {h for h, c in zip(hits.tolist(), codes.tolist(), strict=True) if c % 2} == {n for n, w in enumerate(words) if w.startswith(tuple(terms))}


def test_toxicity_learns_terms_catches_misspellings_and_discounts_quotes(spark):
    # "grumblort" and "snivelpok" are made-up insults.
    texts = [prose(n, 60) + (f" {('grumblort', 'snivelpok')[n // 5 % 2]} " if n % 5 == 0 else " ") + prose(n + 1, 30) for n in range(400)]
    model = toxicity.train_toxicity(spark.createDataFrame([(text, int(n % 5 == 0)) for n, text in enumerate(texts)], LABELLED))
    column = pa.array(["you Grumblort you", "you grumblrt you", 'they wrote "grumblort" there', "nice day", "", None])
    scores = np.concatenate([model.scores(block) for block in text_blocks(column)])
    assert (scores[:2] >= 0.5).all() and (scores[2:] < 0.5).all()


def test_rare_toxic_documents_are_all_learned_from(spark, make_docs):
    docs = make_docs([f"text {n}" for n in range(1000)])
    labels = spark.createDataFrame([(n, int(n % 100 == 0)) for n in range(1000)], "doc_id long, toxic int")
    rare = labels.filter(~language.held_out() & (F.col("toxic") == 1)).count()
    texts, weights = toxicity.labelled_texts(docs, labels, (50, 50))
    assert (texts.count(), texts.where("toxic = 1").count()) == (50 + rare, rare) and rare > 0
    assert weights[0] > 10 and weights[1] == 1


def test_every_supported_term_is_kept(spark):
    # Insults made up for the test.
    source = random.Random(2)
    terms = {"".join(source.choice("qxzwjvy") for _ in range(9)) for _ in range(400)}
    toxic = [" ".join(f"{word} {term}" for word in WORDS[:8]) for term in sorted(terms)]
    found = toxicity.learn_terms(spark.createDataFrame([*((text, 1) for text in toxic), (prose(1, 500), 0)], LABELLED).repartition(4))
    assert all(term.encode().startswith(tuple(found)) for term in terms)


def test_neighbours_reach_the_true_ones(spark):
    vectors = np.random.default_rng(5).normal(size=(3000, 16))
    vectors[100:140] = vectors[100]  # copies: ties go to the smaller id
    rows = [(n, [float(x) for x in v]) for n, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [1.0]), (None, [1.0] * 16), (5004, [None] * 16), rows[7]]
    usable = neighbours.usable_vectors(spark.createDataFrame(rows + odd, "id long, v array<double>"), "id", "v")
    assert usable.count() == 3000
    found = neighbours.nearest_neighbours(usable, F.col("vec_id") % 50 == 0).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 3000, 50):
        own = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        scores = unit @ unit[query]
        scores[query] = -2
        assert all(r["score"] == pytest.approx(scores[r["vec_id"]], abs=1e-12) for r in own)
        hits += len({r["vec_id"] for r in own} & set(np.lexsort((np.arange(3000), -scores.round(12)))[:5].tolist()))
    assert hits >= 0.9 * 300
    assert [r["vec_id"] for r in sorted((r for r in found if r["query_id"] == 100), key=lambda r: r["rank"])] == [101, 102, 103, 104, 105]


def test_empty_tables_give_empty_results(spark, make_docs):
    docs = make_docs(["x"]).limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    model = toxicity.train_toxicity(*toxicity.labelled_texts(docs, labels))
    results = [
        similarity.near_duplicate_groups(docs), similarity.without_near_duplicates(docs), repeats.without_repeats(docs), packing.pack_documents(docs, path),
        outliers.judge_quality(docs), importance.resample(docs, labels), mixing.mix_sources(docs), mixing.repeat_to_mix(docs),
        private_data.find_private_data(docs, private_data.fit_tagger(docs)), toxicity.score_toxicity(docs, model), language.identify_languages(docs, None),
        neighbours.nearest_neighbours(neighbours.usable_vectors(spark.createDataFrame([], "i long, v array<double>"), "i", "v"), F.col("vec_id") % 2 == 0),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_rows_with_null_ids_and_repeated_rows_do_not_break_anything(spark, make_docs):
    text = prose(1, 120)
    docs = make_docs([text, text, text, None, prose(2, 90)], ids=[None, 5, 5, None, 9], langs=[None] * 5, sources=[None, "a", "a", None, None])
    groups = sorted(((r["doc_id"], r["component_id"]) for r in similarity.near_duplicate_groups(docs).collect()), key=str)
    assert groups == [(5, 5), (5, 5), (9, 9), (None, 5), (None, None)]
    assert repeats.without_repeats(docs).agg(F.sum("n_removed")).first()[0] == 0
    assert outliers.judge_quality(docs).count() == mixing.mix_sources(docs).count() == 5
    assert mixing.repeat_to_mix(docs).columns == docs.columns


def test_documents_are_mixed_as_often_as_their_chances_say(make_docs):
    texts = [prose(n, 150 if n % 2 else 10) for n in range(4000)]
    mixed = mixing.mix_sources(make_docs(texts, sources=["ab"[n % 10 == 0] for n in range(4000)])).where("source = 'a'")
    by_size = mixed.withColumn("sampled", F.col("copies") - F.floor(F.col("target") / F.col("source_size")))
    rows = by_size.groupBy(F.col("size") > 100).agg(F.avg("chance"), F.avg("sampled"), F.count("*")).collect()
    chances = sorted(r[1] for r in rows)
    assert len(rows) == 2 and chances[1] > 1.5 * chances[0] > 0
    assert all(abs(r[1] - r[2]) < 4 * (r[1] * (1 - r[1]) / r[3]) ** 0.5 + 0.01 for r in rows)


def test_signs_that_are_no_letters_have_no_language(spark, make_docs):
    docs = make_docs(["some plain words of a language " * 4] * 5 + ["\u00bd \u00b2 12 _ !", "\u6f22"])
    model = language.train_network([b"some plain words of a language", b"andere Worte einer Sprache"] * 20, ["en", "de"] * 20)
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(docs, model).collect()}
    assert found[5] == "und" and found[6] != "und"
