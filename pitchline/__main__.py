"""Command line: ``python -m pitchline <job> --landing DIR --warehouse DIR``.

Jobs: ``batch`` (the weekly run over every landed file), ``stream`` (incremental refresh of
newly landed files; run it again to resume) and ``json`` (landed JSON files, in a folder for
each feed).  These print the row count of every written table.  ``merge`` merges the small
loads of the bronze tables into few files for each week and prints those.
"""

from __future__ import annotations

import argparse

from pitchline.plans import pipeline
from pitchline.session import build_session
from pitchline.sources import Warehouse
from pitchline.streaming import incremental_refresh


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pitchline", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=["batch", "stream", "json", "merge"])
    parser.add_argument("--landing", default="", help="folder of landed document tables")
    parser.add_argument("--warehouse", required=True, help="warehouse folder (shared storage)")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--max-files-per-trigger", type=int, default=None)
    args = parser.parse_args(argv)
    spark = build_session("pitchline", master=args.master)
    if args.job != "merge" and not args.landing:
        parser.error("--landing is required")
    if args.job == "merge":
        for row in pipeline.merge_bronze(Warehouse(spark, args.warehouse)).collect():
            print(*row, sep="\t")
        return
    if args.job == "batch":
        counts = pipeline.run_batch(spark, args.landing, args.warehouse)
    elif args.job == "json":
        counts = pipeline.json_run(spark, args.landing, args.warehouse)
    else:
        counts = incremental_refresh(spark, args.landing, args.warehouse, args.max_files_per_trigger)
    for row in counts.collect():
        print(f"{row.table_name}\t{row.row_count}")


if __name__ == "__main__":
    main()
