"""Conversation repair against a plain search of all edits; the turns are made up for the tests."""

import random

from pyspark.sql import functions as F

from ledgerflow.llm import conversations

TURN = "conv_id long, turn long, role string, text string, part int, rows string"


def sound(roles: list) -> bool:
    return not roles or (len(roles) % 2 == 0 if roles[0] != "s" else len(roles) % 2 == 1 and len(roles) > 1) and all(
        a + b in ("su", "ua", "au") for a, b in zip(roles, roles[1:], strict=False)
    ) and roles[-1] == "a" and roles[0] in "su"


def all_repairs(rows: list, place: int = 0, roles: str = "", cost: int = 0, audit: str = "", spare: int = 3):
    """Every way to edit ``rows`` (initial, fault) with at most ``spare`` insertions in all."""
    if place == len(rows) and sound(list(roles)):
        yield cost, audit
    if spare:
        for role in "ua":
            yield from all_repairs(rows, place, roles + role, cost + 3, audit + "I", spare - 1)
    if place < len(rows):
        role, fault = rows[place]
        yield from all_repairs(rows, place + 1, roles, cost + 4, audit + "D", spare)
        if fault not in ("blank", "duplicate"):
            more = 3 if fault else 0
            yield from all_repairs(rows, place + 1, roles + role, cost + more, audit + "K", spare)
            for new in "ua":
                yield from all_repairs(rows, place + 1, roles + new, cost + more + 3, audit + "R", spare)


def test_cheapest_edits_match_all_repairs():
    source = random.Random(4)
    for _ in range(60):
        rows = [(source.choice("ssuuaax"), source.choice([None, None, "blank", "truncated"])) for _ in range(source.randint(0, 4))]
        letters = "".join("!" if fault == "blank" else role.upper() if fault else role for role, fault in rows)
        paths = {(0, end): conversations.cheapest_edits(letters, 0, end) for end in range(4)}
        assert conversations.chain([{key: path for key, path in paths.items() if path}]) == min(all_repairs(rows)), rows


def test_chained_stretches_equal_one_search():
    source = random.Random(5)
    for _ in range(30):
        letters = "".join(source.choice("suauaUAx!") for _ in range(40))
        cut = sorted(source.sample(range(41), 3))
        pieces = [letters[a:b] for a, b in zip([0, *cut], [*cut, 40], strict=True)]

        def solved(rows):
            paths = {(b, e): conversations.cheapest_edits(rows, b, e) for b in range(4) for e in range(4)}
            return {key: path for key, path in paths.items() if path}

        assert conversations.chain([solved(p) for p in pieces]) == conversations.chain([solved(letters)])


def repaired(spark, rows):
    turns = spark.createDataFrame([(*row, 7, "x") for row in rows], TURN).repartition(3)
    report, result = conversations.repair(turns)
    texts: dict = {}
    for r in result.orderBy("conv_id", "part", "number").collect():
        texts.setdefault(r["conv_id"], []).extend((t["role"], t["text"]) for t in r["turns"])
    return {r["conv_id"]: r for r in report.collect()}, texts, result


def test_odd_turns_have_stated_results(spark):
    rows = [
        (1, 0, "user", "Hi there."), (1, 1, "assistant", "Hello!"),
        (2, None, "system", "Be kind."), (2, 3, "user", "Why?"), (2, 5, "assistant", "Because"), (2, 5, "assistant", "Because"),
        (3, 0, None, None), (4, 0, "tool", "Done."), (4, 1, "assistant", " \t"), (4, 2, "assistant", "x" * 100_000 + "."),
    ]
    report, texts, result = repaired(spark, rows)
    found = {k: tuple(r)[1:] for k, r in report.items()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert found[1] == (0, 0, 0, 0, 0, 0, "KK")
    assert found[2] == (1, 0, 1, 1, 1, 7, "KKKD")
    assert found[3] == (0, 1, 0, 0, 0, 4, "D")
    assert found[4] == (0, 1, 0, 0, 2, 7, "RDK")
    assert texts[2] == [("system", "Be kind."), ("user", "Why?"), ("assistant", "Because")]
    assert texts.get(3, []) == []
    assert texts[4] == [("user", "Done."), ("assistant", "x" * 100_000 + ".")]
    digests = {r["conv_id"]: r["repaired_sha256"] for r in conversations.repaired_digests(result).collect()}
    assert digests[1] == spark.range(1).select(F.sha2(F.lit("user:Hi there.\nassistant:Hello!"), 256)).first()[0]


def test_a_long_conversation_is_repaired_in_stretches(spark):
    source = random.Random(6)
    rows = [(9, n, source.choice(["user", "assistant"]), f"Turn {n}" + source.choice([".", "."," and"])) for n in range(900)]
    report, texts, result = repaired(spark, [*rows, (10, 0, "user", "Last one.")])
    letters = "".join(r[2][0] if r[3].endswith(".") else r[2][0].upper() for r in rows)
    whole = conversations.chain([{(0, 3): conversations.cheapest_edits(letters, 0, 3)}])
    assert (report[9]["cost"], report[9]["audit"]) == whole
    assert result.where("conv_id = 9").count() > 3
    assert sound([role[0] for role, _ in texts[9]])


def test_no_turns_give_no_repairs(spark):
    report, texts, _ = repaired(spark, [])
    assert (report, texts) == ({}, {})
