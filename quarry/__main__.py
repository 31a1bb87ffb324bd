"""Command-line entry points for the file-based jobs.

    python -m quarry league-report PLAYERS LEAGUES STATS OUTPUT
    python -m quarry route-delays TIMETABLE SNAPSHOTS HISTORY
    python -m quarry ingest-snapshots LANDING TIMETABLE HISTORY CHECKPOINT [--continuous]
    python -m quarry backfill-history SNAPSHOTS TIMETABLE HISTORY
    python -m quarry trip-status LANDING STATUS CHECKPOINT [--continuous]
    python -m quarry hourly-delays LANDING SUMMARIES OUTPUT CHECKPOINT [--continuous]

On a cluster, submit this file with spark-submit and ship the package with
--py-files (or install it on the executors); without a configured master
the session runs locally.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from quarry.plans import leagues, transit
from quarry.sources.feed import decode_snapshots, decoded_entities, snapshot_file_stream
from quarry.streaming import ingest, merging
from quarry.streaming.runner import run_to_completion


def _session() -> SparkSession:
    builder = SparkSession.builder.appName("quarry").config("spark.sql.session.timeZone", "UTC")
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quarry")
    sub = parser.add_subparsers(dest="job", required=True)

    report = sub.add_parser("league-report", help="player export files + leagues text -> JSON Lines report")
    report.add_argument("players")
    report.add_argument("leagues")
    report.add_argument("stats")
    report.add_argument("output")
    report.add_argument("--stats-table", default="league_stats")
    report.add_argument("--leagues-table", default="leagues")
    report.add_argument("--max-weight", type=int, default=100)
    report.add_argument("--k", type=int, default=3)

    delays = sub.add_parser("route-delays", help="timetable folder + newest snapshot -> history append")
    delays.add_argument("timetable")
    delays.add_argument("snapshots")
    delays.add_argument("history")
    delays.add_argument("--agency", default=transit.CITY_AGENCY)

    stream = sub.add_parser("ingest-snapshots", help="landing folder of snapshots -> history, incrementally")
    stream.add_argument("landing")
    stream.add_argument("timetable")
    stream.add_argument("history")
    stream.add_argument("checkpoint")
    stream.add_argument("--agency", default=transit.CITY_AGENCY)
    stream.add_argument("--continuous", action="store_true", help="keep running instead of draining and stopping")

    backfill = sub.add_parser("backfill-history", help="every snapshot -> the whole history, replaced")
    backfill.add_argument("snapshots")
    backfill.add_argument("timetable")
    backfill.add_argument("history")
    backfill.add_argument("--agency", default=transit.CITY_AGENCY)

    status = sub.add_parser("trip-status", help="landing folder of snapshots -> newest report per trip")
    status.add_argument("landing")
    status.add_argument("status")
    status.add_argument("checkpoint")
    status.add_argument("--continuous", action="store_true")

    hourly = sub.add_parser("hourly-delays", help="landing folder of snapshots -> hourly mean delay per route")
    hourly.add_argument("landing")
    hourly.add_argument("summaries")
    hourly.add_argument("output")
    hourly.add_argument("checkpoint")
    hourly.add_argument("--continuous", action="store_true")

    args = parser.parse_args(argv)
    spark = _session()
    if args.job == "league-report":
        leagues.run_league_report(
            spark, args.players, args.leagues, args.stats, args.output,
            args.stats_table, args.leagues_table, args.max_weight, args.k,
        )
    elif args.job == "route-delays":
        result, common = transit.run_route_delay_job(spark, args.timetable, args.snapshots, args.history, args.agency)
        print(f"trip ids shared by timetable and snapshot: {common}")
        result.show(truncate=False)
    elif args.job == "ingest-snapshots":
        tt = transit.read_timetable_folder(spark, args.timetable)
        query = ingest.start_snapshot_ingest(
            snapshot_file_stream(spark, args.landing), tt["routes"], tt["trips"], tt["agency"],
            args.history, args.checkpoint, args.agency, available_now=not args.continuous,
        )
        run_to_completion(query)
    elif args.job == "trip-status":
        run_to_completion(
            merging.start_trip_status(
                snapshot_file_stream(spark, args.landing), args.status, args.checkpoint,
                available_now=not args.continuous,
            )
        )
    elif args.job == "hourly-delays":
        run_to_completion(
            merging.start_hourly_route_delay(
                snapshot_file_stream(spark, args.landing), args.summaries, args.output, args.checkpoint,
                available_now=not args.continuous,
            )
        )
    elif args.job == "backfill-history":
        tt = transit.read_timetable_folder(spark, args.timetable)
        feed = decoded_entities(decode_snapshots(spark, args.snapshots))
        ingest.backfill_history(tt["routes"], tt["trips"], tt["agency"], feed, args.history, args.agency)


if __name__ == "__main__":
    main()
