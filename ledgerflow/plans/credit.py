"""Credit-card payment jobs over ``credit_txn_log``.

Lines are ``card,txn,amount,terminal[,...]``. A payment *qualifies* for the
ranking jobs when its amount is at least 10 (NaN is not) and its trimmed line
is longer than 10 characters; a card *passes the gate* with more than three
qualifying payments. The order of the steps matters: rows removed after the
gate still counted towards it, and the gate is not checked again.

Plan shape of the ranking jobs: a small job first looks for hot cards in a
sample of the lines (a file sample of large tables). The main plan is then
scan -> parse once -> guarded filter -> exchange on ``card_id`` -> count
window (the gate) -> gated filter -> numbering window, one shuffle in all.
Hot cards, if any, skip both windows: their counts come from a map-side
combined aggregate and their numbers from counts per value (see
:mod:`ledgerflow.operators.ranking`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.fields import first_field
from ledgerflow.operators.filters import (
    MIN_AMOUNT,
    MIN_TERMINAL_LENGTH,
    checked_amount,
    filter_min_amount,
    malformed_amount,
    qualifies_credit,
    valid_terminal,
)
from ledgerflow.operators.groups import concat_by_key, with_group_count
from ledgerflow.operators.card_order import (
    number_within_card,
    per_terminal,
    position_within_card,
    rank_smallest_first,
    smallest_first_order,
    within_card_order,
)
from ledgerflow.operators.ranking import (
    DEFAULT_HOT_ROWS,
    HOT_FLAG,
    HotKeySample,
    count_split_groups,
    find_hot_keys,
    sample_for_hot_groups,
    split_rows_by_hot,
)
from ledgerflow.operators.records import transaction_fields
from ledgerflow.operators.sketches import frequent_items
from ledgerflow.sources.tables import hot_key_sample, read_table

GATE_MORE_THAN = 3
TABLE = "credit_txn_log"


def _credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TABLE)


# ---------------------------------------------------------------- history


def qualifying_payments(raw: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """Payments of amount >= 10 (NaN out), any line length; malformed amounts fail or drop."""
    return filter_min_amount(transaction_fields(raw), MIN_AMOUNT, on_malformed)


def card_history(raw: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """Per card, every qualifying raw line followed by '#', concatenated.

    Columns: card_id, packed, records. Lines are packed in code-point order.
    :func:`card_history_sizes` tells how large each value will be.
    """
    return concat_by_key(qualifying_payments(raw, on_malformed), ["card_id"], "line", "#", "packed")


def card_history_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return card_history(_credit(spark, tables_dir))


def card_history_lenient_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return card_history(_credit(spark, tables_dir), on_malformed="drop")


def dropped_payments(raw: DataFrame) -> DataFrame:
    """Rows that the lenient jobs drop: a missing or unparsable amount, with the reason."""
    txns = transaction_fields(raw)
    return txns.where(malformed_amount()).select(
        "line",
        "amount_raw",
        F.when(F.col("amount_raw").isNull(), F.lit("missing_amount")).otherwise(F.lit("bad_amount")).alias("reason"),
    )


def card_history_arrays(raw: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """Per card, its qualifying lines as a sorted array, their number and total characters."""
    return (
        qualifying_payments(raw, on_malformed)
        .groupBy("card_id")
        .agg(
            F.sort_array(F.collect_list("line")).alias("lines"),
            F.count(F.lit(1)).alias("n_lines"),
            F.sum(F.length("line")).cast("bigint").alias("total_chars"),
        )
    )


def card_history_arrays_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return card_history_arrays(_credit(spark, tables_dir))


def card_history_sizes(raw: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """Per card, how many lines card_history packs and the packed value's UTF-8 bytes.

    A pure aggregate: it finds cards too large to pack without packing them.
    """
    return (
        qualifying_payments(raw, on_malformed)
        .groupBy("card_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.sum(F.octet_length("line") + F.lit(1)).cast("bigint").alias("packed_bytes"),
        )
    )


def card_history_sizes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return card_history_sizes(_credit(spark, tables_dir))


# ---------------------------------------------------------------- gate


# Ties in the ranking jobs are broken by txn_id alone: rows still tied are
# alike in every output column, so the raw line stays out of the shuffle.
RANK_TIES = ("txn_id",)


def _gated(
    raw: DataFrame,
    on_malformed: str,
    hot_rows: int = DEFAULT_HOT_ROWS,
    hot_sample: HotKeySample | None = None,
    order: list | None = None,
) -> tuple[DataFrame, DataFrame | None, int]:
    """Qualifying rows with ``__card_rows``, their card's qualifying count; the
    table of hot cards (None when no card is hot); and the hot-size threshold.

    Only the columns the ranking jobs output travel on, plus ``__problem``: the
    failure message of a row without a terminal field, null for other rows.

    Hot cards are looked for in ``hot_sample``, by default a row sample of
    ``raw``; its rows are only counted, never checked, so a malformed amount in
    the sample fails nothing. Lines are routed to the hot or the ordinary
    branch by their first field before they are parsed.
    """
    sample = hot_sample or sample_for_hot_groups(raw.select("line"), hot_rows)
    hot = find_hot_keys(
        sample,
        ["card_id"],
        lambda rows: transaction_fields(rows.select("line")).where(qualifies_credit(amount=checked_amount("drop"))),
    )

    def slim(lines: DataFrame) -> DataFrame:
        qualifying = transaction_fields(lines).where(qualifies_credit(amount=checked_amount(on_malformed)))
        problem = F.when(
            F.col("terminal_id").isNull(), F.concat(F.lit("missing terminal field in line: "), F.col("line"))
        )
        return qualifying.select("card_id", "txn_id", "amount", "terminal_id", problem.alias("__problem"))

    if hot is None:
        cold, hot_part = slim(raw), None
    else:
        cold_lines, hot_lines = split_rows_by_hot(raw.select("line"), hot, first_field("line"), "card_id")
        cold, hot_part = slim(cold_lines), slim(hot_lines)
    counted = count_split_groups(cold, hot_part, ["card_id"], "__card_rows", hot, order, at_least=GATE_MORE_THAN)
    return counted, hot, sample.hot_rows


def _after_gate(terminal_rule, on_malformed: str):
    """CASE: below the gate -> out; passing row without terminal -> fail or drop; else the rule.

    The gate count sits in the same CASE, so the terminal check cannot run
    ahead of the gate.
    """
    below = F.col("__card_rows") <= F.lit(GATE_MORE_THAN)
    no_terminal = F.col("terminal_id").isNull()
    on_missing = F.lit(False) if on_malformed == "drop" else F.raise_error(F.col("__problem"))
    return F.when(below, F.lit(False)).when(no_terminal, on_missing).otherwise(terminal_rule)


def card_sequence(
    raw: DataFrame, on_malformed: str = "fail", hot_rows: int = DEFAULT_HOT_ROWS, hot_sample: HotKeySample | None = None
) -> DataFrame:
    """Number every qualifying payment of a passing card, by terminal, then amount from largest.

    Columns: txn_id, card_id, seq, terminal_id, amount.
    """
    counted, hot, threshold = _gated(raw, on_malformed, hot_rows, hot_sample, within_card_order(RANK_TIES))
    gated = counted.where(_after_gate(F.lit(True), on_malformed))
    numbered = number_within_card(gated, hot=hot, hot_rows=threshold, tie=RANK_TIES)
    return numbered.select("txn_id", "card_id", "seq", "terminal_id", "amount")


def _file_sample(spark: SparkSession, tables_dir: str) -> HotKeySample:
    return hot_key_sample(spark, tables_dir, TABLE, DEFAULT_HOT_ROWS)


def card_sequence_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return card_sequence(_credit(spark, tables_dir), hot_sample=_file_sample(spark, tables_dir))


def card_sequence_lenient_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return card_sequence(_credit(spark, tables_dir), on_malformed="drop", hot_sample=_file_sample(spark, tables_dir))


def credit_ranked_rows(
    raw: DataFrame, on_malformed: str = "fail", hot_rows: int = DEFAULT_HOT_ROWS, hot_sample: HotKeySample | None = None
) -> tuple[DataFrame, DataFrame | None, int]:
    """The rows the credit terminal ranking numbers (gated, then valid terminals
    only), the table of hot cards, and the hot-size threshold."""
    counted, hot, threshold = _gated(
        raw, on_malformed, hot_rows, hot_sample, per_terminal(smallest_first_order(RANK_TIES))
    )
    return counted.where(_after_gate(valid_terminal(MIN_TERMINAL_LENGTH), on_malformed)), hot, threshold


def credit_terminal_rank(
    raw: DataFrame, on_malformed: str = "fail", hot_rows: int = DEFAULT_HOT_ROWS, hot_sample: HotKeySample | None = None
) -> DataFrame:
    """Per passing card and valid terminal, payments numbered smallest amount first.

    Columns: txn_id, terminal_id, card_id, seq, amount.
    """
    ranked, hot, threshold = credit_ranked_rows(raw, on_malformed, hot_rows, hot_sample)
    numbered = rank_smallest_first(ranked, hot=hot, hot_rows=threshold, tie=RANK_TIES)
    return numbered.select("txn_id", "terminal_id", "card_id", "seq", "amount")


def credit_terminal_rank_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return credit_terminal_rank(_credit(spark, tables_dir), hot_sample=_file_sample(spark, tables_dir))


def credit_terminal_rank_lenient_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return credit_terminal_rank(
        _credit(spark, tables_dir), on_malformed="drop", hot_sample=_file_sample(spark, tables_dir)
    )


def lenient_drops(raw: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """What the lenient sequencing and ranking jobs drop, with the reason.

    Malformed amounts are dropped before qualifying; qualifying rows without a
    terminal field are dropped once their card passes the gate.
    """
    malformed = dropped_payments(raw).select("line", "reason")
    qualifying = transaction_fields(raw).where(qualifies_credit(amount=checked_amount("drop")))
    counted = with_group_count(qualifying, ["card_id"], "__card_rows", hot_rows)
    missing_terminal = counted.where(
        (F.col("__card_rows") > GATE_MORE_THAN) & F.col("terminal_id").isNull()
    ).select("line", F.lit("missing_terminal").alias("reason"))
    return malformed.unionByName(missing_terminal)


def lenient_drops_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lenient_drops(_credit(spark, tables_dir))


def credit_cheapest_per_terminal(raw: DataFrame) -> DataFrame:
    """Per passing card and valid terminal: smallest amount, row count, and a txn_id at that amount.

    The first place of the credit ranking, without numbering the rest.
    """
    ranked, _, _ = credit_ranked_rows(raw)
    return (
        ranked.groupBy("card_id", "terminal_id")
        .agg(
            F.min("amount").alias("amount"),
            F.count(F.lit(1)).alias("n_rows"),
            F.min_by("txn_id", F.struct("amount", "txn_id")).alias("txn_id"),
        )
    )


def credit_cheapest_per_terminal_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return credit_cheapest_per_terminal(_credit(spark, tables_dir))


# ---------------------------------------------------------------- counts


def card_terminal_counts(raw: DataFrame) -> DataFrame:
    """Per (card, terminal) as written: all rows and the qualifying ones."""
    txns = transaction_fields(raw)
    qualifies = qualifies_credit(amount=checked_amount("fail"))
    return txns.groupBy("card_id", "terminal_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(qualifies.cast("bigint")).alias("n_qualifying"),
    )


def card_terminal_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return card_terminal_counts(_credit(spark, tables_dir))


def card_gate_status(raw: DataFrame) -> DataFrame:
    """Per card: rows, qualifying rows, whether it passes the gate, and the rows it ranks."""
    txns = transaction_fields(raw).withColumn("__amount", checked_amount("fail"))
    qualifies = qualifies_credit(amount="__amount")
    ranked = qualifies & F.coalesce(valid_terminal(MIN_TERMINAL_LENGTH), F.lit(False))
    per_card = txns.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(qualifies.cast("bigint")).alias("n_qualifying"),
        F.sum(ranked.cast("bigint")).alias("__n_valid"),
    )
    passes = F.col("n_qualifying") > GATE_MORE_THAN
    return per_card.select(
        "card_id",
        "n_rows",
        "n_qualifying",
        passes.alias("passes"),
        F.when(passes, F.col("__n_valid")).otherwise(F.lit(0)).cast("bigint").alias("n_ranked"),
    )


def card_gate_status_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return card_gate_status(_credit(spark, tables_dir))


# ---------------------------------------------------------------- ordering


def sort_within_card(
    raw: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS, hot_sample: HotKeySample | None = None
) -> DataFrame:
    """Every payment with ``pos``, its place in its card by terminal as text,
    then numeric amount (NaN after every number). No filter applies.

    Lines of hot cards are routed to the range-split numbering by their first
    field before they are parsed."""
    sample = hot_sample or sample_for_hot_groups(raw.select("line"), hot_rows)
    hot = find_hot_keys(sample, ["card_id"], lambda rows: transaction_fields(rows.select("line")))

    def checked(lines: DataFrame) -> DataFrame:
        return transaction_fields(lines).where(checked_amount("fail").isNotNull())

    if hot is None:
        txns = checked(raw)
    else:
        cold_lines, hot_lines = split_rows_by_hot(raw.select("line"), hot, first_field("line"), "card_id")
        txns = checked(cold_lines).withColumn(HOT_FLAG, F.lit(False)).unionByName(
            checked(hot_lines).withColumn(HOT_FLAG, F.lit(True))
        )
    numbered = position_within_card(txns, hot=hot, hot_rows=sample.hot_rows)
    return numbered.select("card_id", "pos", "terminal_id", "amount", "txn_id", "line")


def sort_within_card_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sort_within_card(_credit(spark, tables_dir), hot_sample=_file_sample(spark, tables_dir))




def approx_hot_cards(raw: DataFrame, min_share: float = 0.01, error_share: float = 0.005) -> DataFrame:
    """Cards holding at least ``min_share`` of all payment lines, with estimated
    counts from a fixed-size frequent-items sketch: the skew that strains
    per-card grouping, found without grouping by card. Columns: card_id, n_est."""
    cards = raw.select(first_field("line").alias("card_id"))
    return frequent_items(cards, "card_id", min_share, error_share)


def approx_hot_cards_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_hot_cards(_credit(spark, tables_dir))


def hot_card_terminal_counts(raw: DataFrame, min_share: float = 0.01, error_share: float = 0.005) -> DataFrame:
    """For each card holding at least ``min_share`` of all payment lines, its exact rows per terminal.

    A sketch picks the candidates, a few hundred at most and among them every
    card that large. A second pass counts their lines alone, and the exact counts
    decide which of them stay. Amounts play no part.
    """
    likely = approx_hot_cards(raw, min_share, error_share).select("card_id")
    lines = raw.select("line", first_field("line").alias("card_id")).join(F.broadcast(likely), "card_id", "left_semi")
    counts = transaction_fields(lines.select("line")).groupBy("card_id", "terminal_id").agg(F.count(F.lit(1)).alias("n_rows"))
    of_card = F.sum("n_rows").over(Window.partitionBy("card_id"))
    total = raw.agg(F.count(F.lit(1)).alias("__all"))
    sized = counts.withColumn("__card_rows", of_card).crossJoin(F.broadcast(total))
    return sized.where(F.col("__card_rows") >= F.col("__all") * min_share).select("card_id", "terminal_id", "n_rows")


def hot_card_terminal_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_card_terminal_counts(_credit(spark, tables_dir))
