"""Command line: run the layers over a folder of source tables.

    python -m ledgerlake all     --source DIR --lake DIR [--tenant NAME]
    python -m ledgerlake land    --source DIR --lake DIR [--incremental]
    python -m ledgerlake bronze  --lake DIR
    python -m ledgerlake silver  --lake DIR
    python -m ledgerlake gold    --lake DIR
    python -m ledgerlake stream  --lake DIR [--table trans]

``land`` and ``all`` read one Parquet dataset per source table from
``--source``, or text files named ``<table>.<delivery>.csv`` or ``.csv.gz``; the other commands rebuild a layer from the stored layer
before it.  ``stream`` brings the streamed bronze table of ``--table`` up to
date with every delivery landed since its last run.
"""

from __future__ import annotations

import argparse

from ledgerlake.session import build_session
from ledgerlake.sources.lake import DEFAULT_TENANT, Lake


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerlake")
    parser.add_argument("command", choices=["all", "land", "bronze", "silver", "gold", "stream"])
    parser.add_argument("--source")
    parser.add_argument("--lake", required=True)
    parser.add_argument("--tenant", default=DEFAULT_TENANT)
    parser.add_argument("--master", help="default: as spark-submit or the Spark settings say")
    parser.add_argument("--incremental", action="store_true")
    parser.add_argument("--table", default="trans")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    lake = Lake(args.lake, args.tenant)
    if args.command in ("all", "land") and not args.source:
        parser.error(f"{args.command} needs --source")
    if args.command == "all":
        from ledgerlake.plans.layers import run_layers

        run_layers(spark, lake, args.source).show(100, truncate=False)
    elif args.command == "land":
        from ledgerlake.plans.layers import incremental_landing

        incremental_landing(spark, lake, args.source, force=not args.incremental).show(100, truncate=False)
    elif args.command == "bronze":
        from ledgerlake.plans.bronze import build_bronze

        build_bronze(spark, lake).show(truncate=False)
    elif args.command == "silver":
        from ledgerlake.plans.silver import build_silver

        build_silver(spark, lake).show(truncate=False)
    elif args.command == "gold":
        from ledgerlake.plans.gold import build_gold

        build_gold(spark, lake).show(truncate=False)
    else:
        from ledgerlake.streaming.deliveries import BronzeAppender, run_until_caught_up

        run_until_caught_up(spark, lake, args.table, BronzeAppender(lake, args.table),
                            f"bronze_{args.table}")


if __name__ == "__main__":
    main()
