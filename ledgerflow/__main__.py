"""Run a job from the command line.

    python -m ledgerflow <job> <tables_dir> <new_output_folder>
    python -m ledgerflow --text <job> <folder_of_text_files> <new_output_folder>
    python -m ledgerflow --stream [--once] <stream_job> <tables_dir> <job_folder>
    python -m ledgerflow --list
"""

from __future__ import annotations

import argparse
import sys

from ledgerflow.plans.catalog import JOBS, LENIENT_TEXT_JOBS, STREAMS, TEXT_JOBS, run_job, run_stream, run_text_job
from ledgerflow.session import local_session

EXTRA_JOBS = ("staged_card_sequence", "quarantine_transit_lines", "upsert_card_history")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerflow")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("out", nargs="?", help="new output folder; must not exist")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--master", default=None, help="run on a local master, e.g. 'local[8]'")
    parser.add_argument(
        "--text", action="store_true", help="read the input as a folder of plain text lines instead of landing tables"
    )
    parser.add_argument(
        "--stream", action="store_true", help="run a streaming job; its folder keeps result and checkpoint"
    )
    parser.add_argument("--once", action="store_true", help="with --stream: process what has landed, then stop")
    parser.add_argument("--max-files", type=int, help="with --stream: landed files that one batch takes at most")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted([*JOBS, *EXTRA_JOBS, *STREAMS])))
        return 0
    known = STREAMS if args.stream else {**JOBS, **dict.fromkeys(EXTRA_JOBS)}
    if args.job not in known:
        parser.error(f"unknown {'streaming ' if args.stream else ''}job {args.job!r}")
    if not (args.tables_dir and args.out):
        parser.error("need a tables folder and a new output folder")
    if args.master:
        spark = local_session(cores=args.master.removeprefix("local[").removesuffix("]"))
    else:
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.appName(f"ledgerflow-{args.job}").getOrCreate()
    if args.stream:
        query = run_stream(spark, args.job, args.tables_dir, args.out, once=args.once, max_files=args.max_files)
        if not args.once:
            query.awaitTermination()
    elif args.text:
        served = sorted([*TEXT_JOBS, *LENIENT_TEXT_JOBS, "staged_card_sequence"])
        if args.job not in served:
            parser.error(f"{args.job!r} needs landing tables; text input serves: {', '.join(served)}")
        run_text_job(spark, args.job, args.tables_dir, args.out)
    else:
        run_job(spark, args.job, args.tables_dir, args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
