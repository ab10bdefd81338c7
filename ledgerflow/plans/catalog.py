"""Every job by name, as a function of ``(spark, tables_dir)``, and how each
job stores its result when run from the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.records import format_records
from ledgerflow.plans import credit, history, journeys, landing, payments, reconcile, text_folders, transit, words
from ledgerflow.sources.tables import read_table, stream_table
from ledgerflow.sources.text_files import write_key_values
from ledgerflow.streaming import jobs as streaming

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "word_count": words.word_count_from_tables,
    "tokenize_lines": words.tokenize_lines_from_tables,
    "word_count_by_file": words.word_count_by_file_from_tables,
    "top_words": words.top_words_from_tables,
    "word_line_frequency": words.word_line_frequency_from_tables,
    "approx_heavy_words": words.approx_heavy_words_from_tables,
    "approx_distinct_words": words.approx_distinct_words_from_tables,
    "unpaired_records": reconcile.unpaired_records_from_tables,
    "paired_records": reconcile.paired_records_from_tables,
    "unpaired_key_summary": reconcile.unpaired_key_summary_from_tables,
    "feed_tag_counts": reconcile.feed_tag_counts_from_tables,
    "parse_tagged": reconcile.parse_tagged_from_tables,
    "card_history": credit.card_history_from_tables,
    "card_history_lenient": credit.card_history_lenient_from_tables,
    "card_history_arrays": credit.card_history_arrays_from_tables,
    "card_history_sizes": credit.card_history_sizes_from_tables,
    "card_sequence": credit.card_sequence_from_tables,
    "card_sequence_lenient": credit.card_sequence_lenient_from_tables,
    "credit_terminal_rank": credit.credit_terminal_rank_from_tables,
    "credit_terminal_rank_lenient": credit.credit_terminal_rank_lenient_from_tables,
    "credit_cheapest_per_terminal": credit.credit_cheapest_per_terminal_from_tables,
    "credit_lenient_drops": credit.lenient_drops_from_tables,
    "card_terminal_counts": credit.card_terminal_counts_from_tables,
    "card_gate_status": credit.card_gate_status_from_tables,
    "sort_within_card": credit.sort_within_card_from_tables,
    "approx_hot_cards": credit.approx_hot_cards_from_tables,
    "parse_transactions": transit.parse_transactions_from_tables,
    "transit_terminal_rank": transit.transit_terminal_rank_from_tables,
    "transit_three_largest_per_terminal": transit.transit_three_largest_per_terminal_from_tables,
    "transit_rank_report": transit.transit_rank_report_from_tables,
    "malformed_amounts": transit.malformed_amounts_from_tables,
    "quarantine_transit_lines": transit.quarantine_transit_lines_from_tables,
    "terminal_tap_counts": transit.terminal_tap_counts_from_tables,
    "busy_transit_cards": transit.busy_transit_cards_from_tables,
    "approx_distinct_cards_per_terminal": transit.approx_distinct_cards_per_terminal_from_tables,
    "approx_amount_quantiles_per_terminal": transit.approx_amount_quantiles_per_terminal_from_tables,
    "read_key_values": history.read_key_values_from_tables,
    "unpack_records": history.unpack_records_from_tables,
    "packed_card_sequence": history.packed_card_sequence_from_tables,
    "packed_history_checks": history.packed_history_checks_from_tables,
    "upsert_card_history": history.upsert_card_history_from_tables,
    "landed_file_summary": landing.landed_file_summary_from_tables,
    "duplicate_txn_lines": landing.duplicate_txn_lines_from_tables,
    "transit_journeys": journeys.transit_journeys_from_tables,
    "terminal_settlement": payments.terminal_settlement_from_tables,
    "payments_at_new_terminals": payments.payments_at_new_terminals_from_tables,
    "reconcile_amounts": reconcile.reconcile_amounts_from_tables,
    "hot_card_terminal_counts": credit.hot_card_terminal_counts_from_tables,
}


STREAMING_JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "ingest_landed_lines": streaming.ingest_landed_lines_from_tables,
    "stream_word_count": streaming.stream_word_count_from_tables,
    "stream_unpaired_records": streaming.stream_unpaired_records_from_tables,
    "stream_card_history": streaming.stream_card_history_from_tables,
    "stream_credit_terminal_rank": streaming.stream_credit_terminal_rank_from_tables,
    "stream_card_sequence": streaming.stream_card_sequence_from_tables,
    "stream_transit_terminal_rank": streaming.stream_transit_terminal_rank_from_tables,
    "stream_malformed_amounts": streaming.stream_malformed_amounts_from_tables,
    "stream_hourly_card_activity": streaming.stream_hourly_card_activity_from_tables,
    "stream_card_gate_status": streaming.stream_card_gate_status_from_tables,
    "stream_ranking_backlog": streaming.stream_ranking_backlog_from_tables,
}

FILE_JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "staged_card_sequence": history.staged_card_sequence_from_tables,
    "read_lines": landing.read_lines_from_tables,
    "write_key_values": landing.write_key_values_from_tables,
    "publish_payment_days": payments.publish_payment_days_from_tables,
    "rank_text_folder_lenient": text_folders.rank_text_folder_lenient_from_tables,
}


def _ranking_lines(columns: list[str]):
    def write(result: DataFrame, out: str) -> None:
        rows = result.withColumn("__rec", format_records(columns))
        write_key_values(rows, out, "__rec", None, order_by=["card_id", "__rec"])

    return write


def _write_word_count(result: DataFrame, out: str) -> None:
    write_key_values(result, out, "word", F.col("n").cast("string"), order_by=["word"])


def _write_card_history(result: DataFrame, out: str) -> None:
    write_key_values(result, out, "card_id", "packed", order_by=["card_id"])


def _write_card_sequence(result: DataFrame, out: str) -> None:
    history.write_sequenced(result, out)


def _write_unpaired(result: DataFrame, out: str) -> None:
    write_key_values(result, out, "line", None, order_by=["key", "line"])


def _write_parquet(result: DataFrame, out: str) -> None:
    result.write.mode("errorifexists").parquet(out)


WRITERS = {
    "word_count": _write_word_count,
    "card_history": _write_card_history,
    "card_history_lenient": _write_card_history,
    "card_sequence": _write_card_sequence,
    "card_sequence_lenient": _write_card_sequence,
    "credit_terminal_rank": _ranking_lines(["txn_id", "terminal_id", "card_id", "seq"]),
    "credit_terminal_rank_lenient": _ranking_lines(["txn_id", "terminal_id", "card_id", "seq"]),
    "transit_terminal_rank": _ranking_lines(["txn_id", "terminal_id", "card_id", "seq"]),
    "unpaired_records": _write_unpaired,
}


# Jobs that read only the line, and so also run over a folder of plain text files.
TEXT_JOBS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "word_count": words.word_count,
    "unpaired_records": reconcile.unpaired_records,
    "card_history": credit.card_history,
    "card_sequence": credit.card_sequence,
    "credit_terminal_rank": credit.credit_terminal_rank,
    "transit_terminal_rank": transit.transit_terminal_rank,
}

# Lenient jobs over plain text: the job, and the report of the lines it drops.
LENIENT_TEXT_JOBS: dict[str, tuple[Callable[..., DataFrame], Callable[[DataFrame], DataFrame]]] = {
    "card_history_lenient": (credit.card_history, credit.dropped_payments),
    "card_sequence_lenient": (credit.card_sequence, credit.lenient_drops),
    "credit_terminal_rank_lenient": (credit.credit_terminal_rank, credit.lenient_drops),
}


def read_text_input(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every text file under ``path``, shaped like a landing table
    (``byte_offset`` is not known for plain text and stays null)."""
    return spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("src_file"),
        F.lit(None).cast("bigint").alias("byte_offset"),
    )


def run_text_job(spark: SparkSession, name: str, text_dir: str, out: str) -> None:
    """Run job ``name`` over a folder of plain text lines and store it in the new folder ``out``.

    Lines that a lenient job drops go to ``out + '_report'`` with the reason.
    """
    if name in LENIENT_TEXT_JOBS:
        job, dropped = LENIENT_TEXT_JOBS[name]
        lines = text_folders.payments_and_faults(spark, text_dir)
        WRITERS[name](job(lines, on_malformed="drop"), out)
        dropped(lines).write.mode("errorifexists").parquet(out + "_report")
        return
    raw = read_text_input(spark, text_dir)
    if name == "staged_card_sequence":
        history.staged_card_sequence(spark, raw, out)
        return
    if name == "card_history":
        _write_card_history(credit.card_history(raw), out)
        return
    WRITERS.get(name, _write_parquet)(TEXT_JOBS[name](raw), out)
    if name == "transit_terminal_rank":
        transit.transit_rank_report(raw).write.mode("errorifexists").parquet(out + "_report")


def run_job(spark: SparkSession, name: str, tables_dir: str, out: str) -> None:
    """Run job ``name`` over the tables in ``tables_dir`` and store it in the new folder ``out``.

    Text jobs write their key-value lines in key order; side reports (dropped
    or unparsable rows) go to ``out + '_report'``; other jobs write Parquet.
    """
    if name == "staged_card_sequence":
        history.staged_card_sequence(spark, read_table(spark, tables_dir, "credit_txn_log"), out)
        return
    if name == "quarantine_transit_lines":
        transit.write_quarantine(transit.quarantine_transit_lines_from_tables(spark, tables_dir), out, out + "_quarantine")
        return
    if name == "upsert_card_history":
        merged = history.upsert_card_history(
            read_table(spark, tables_dir, history.TABLE),
            read_table(spark, tables_dir, credit.TABLE),
        )
        history.write_merged_history(merged, out)
        return
    if name in ("card_history", "card_history_lenient"):
        on_malformed = "drop" if name.endswith("lenient") else "fail"
        raw = read_table(spark, tables_dir, credit.TABLE)
        _write_card_history(credit.card_history(raw, on_malformed), out)
        if on_malformed == "drop":
            credit.dropped_payments(raw).write.mode("errorifexists").parquet(out + "_report")
        return
    result = JOBS[name](spark, tables_dir)
    WRITERS.get(name, _write_parquet)(result, out)
    report = _report(spark, name, tables_dir)
    if report is not None:
        report.write.mode("errorifexists").parquet(out + "_report")


def _report(spark: SparkSession, name: str, tables_dir: str) -> DataFrame | None:
    if name == "transit_terminal_rank":
        return transit.transit_rank_report(read_table(spark, tables_dir, transit.TABLE))
    if name == "card_history_lenient":
        return credit.dropped_payments(read_table(spark, tables_dir, credit.TABLE))
    if name in ("card_sequence_lenient", "credit_terminal_rank_lenient"):
        return credit.lenient_drops(read_table(spark, tables_dir, credit.TABLE))
    return None


# Streaming jobs: the landing table each reads, the starter, and whether it
# keeps a row table of its own.
STREAMS = {
    "ingest_landed_lines": ("credit_txn_log", streaming.ingest_landed_lines, False),
    "stream_malformed_amounts": ("transit_tap_log", streaming.stream_malformed_amounts, False),
    "stream_word_count": ("text_corpus", streaming.stream_word_count, False),
    "stream_card_gate_status": ("credit_txn_log", streaming.stream_card_gate_status, False),
    "stream_hourly_card_activity": ("credit_txn_log", streaming.stream_hourly_card_activity, False),
    "stream_card_history": ("credit_txn_log", streaming.stream_card_history, True),
    "stream_card_sequence": ("credit_txn_log", streaming.stream_card_sequence, True),
    "stream_credit_terminal_rank": ("credit_txn_log", streaming.stream_credit_terminal_rank, True),
    "stream_transit_terminal_rank": ("transit_tap_log", streaming.stream_transit_terminal_rank, True),
    "stream_unpaired_records": ("feed_records", streaming.stream_unpaired_records, True),
}


def run_stream(spark: SparkSession, name: str, tables_dir: str, folder: str, once: bool = False, max_files: int | None = None):
    """Run streaming job ``name`` over the landing table in ``tables_dir``.

    ``folder`` holds the result (``result``), the job's row table (``rows``)
    and its checkpoint (``checkpoint``); starting again with the same folder
    resumes where the job stopped. With ``once`` the job processes what has
    landed and returns; otherwise the running query is returned. ``max_files``
    bounds how many landed files one batch takes.
    """
    table, start, keyed = STREAMS[name]
    source = stream_table(spark, tables_dir, table, max_files_per_trigger=max_files)
    result, rows, checkpoint = (f"{folder.rstrip('/')}/{part}" for part in ("result", "rows", "checkpoint"))
    if keyed:
        return start(spark, source, rows, result, checkpoint, once=once)
    return start(spark, source, result, checkpoint, once=once)
