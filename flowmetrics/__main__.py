"""Command line: run the batch jobs, the ingest streams, live metrics and reports.

    python -m flowmetrics sales   --csv EXPORT --root LAKE
    python -m flowmetrics add-sales --csv EXPORT --root LAKE
    python -m flowmetrics publish --root LAKE
    python -m flowmetrics ingest  {purchases,trips} --landing DIR --sink DIR --checkpoint DIR [--max-files N] [--distinct-files] [--once]
    python -m flowmetrics live    METRIC --landing DIR --out DIR --checkpoint DIR [--max-files N] [--once]
    python -m flowmetrics report  {purchases,trips} --sink DIR --out DIR [--city NAME]

Paths may be any URI Spark can read and write. ``--once`` drains what has
landed and stops (``availableNow``); otherwise the stream runs until stopped.
"""

import argparse
import json
from dataclasses import asdict

from flowmetrics.plans import reports, sales_jobs
from flowmetrics.plans.sales_increments import add_sales_export
from flowmetrics.schemas import PURCHASE_SCHEMA, TRIP_SCHEMA
from flowmetrics.session import build_session
from flowmetrics.sources import read_snapshot
from flowmetrics.streaming import ingest_purchases, ingest_trips, live, purchase_stream, trip_stream
from flowmetrics.streaming.ingest import MAX_FILE_AGE

LIVE_METRICS = {
    "trip-metrics": ("trips", live.TRIP_METRICS),
    "trip-location-fares": ("trips", live.TRIP_LOCATION_FARES),
    "trip-vehicle-counts": ("trips", live.TRIP_VEHICLE_COUNTS),
    "trip-peak-hour": ("trips", live.TRIP_PEAK_HOUR),
    "trip-traffic": ("trips", live.TRIP_TRAFFIC),
    "trip-fare-trend": ("trips", live.TRIP_FARE_TREND),
    "trip-alerts": ("trips", live.TRIP_ALERTS),
    "trip-latest": ("trips", live.TRIP_LATEST),
    "purchase-kpis": ("purchases", live.PURCHASE_KPIS),
    "purchase-kpis-per-city": ("purchases", live.PURCHASE_KPIS_PER_CITY),
    "purchase-city-share": ("purchases", live.PURCHASE_CITY_SHARE),
    "purchase-product-revenue": ("purchases", live.PURCHASE_PRODUCT_REVENUE),
    "purchase-revenue-trend": ("purchases", live.PURCHASE_REVENUE_TREND),
    "purchase-latest": ("purchases", live.PURCHASE_LATEST),
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="flowmetrics")
    parser.add_argument("--master", help="Spark master; by default the one spark-submit gives")
    sub = parser.add_subparsers(dest="command", required=True)

    sales = sub.add_parser("sales", help="clean the sales CSV export and write the clean and curated layers")
    sales.add_argument("--csv", required=True)
    sales.add_argument("--root", required=True)

    add = sub.add_parser("add-sales", help="add a new export to the layers that `sales` wrote")
    add.add_argument("--csv", required=True)
    add.add_argument("--root", required=True)

    publish = sub.add_parser("publish", help="publish the serving KPI tables as CSV")
    publish.add_argument("--root", required=True)

    ingest = sub.add_parser("ingest", help="stream landed JSON files into a Parquet sink")
    ingest.add_argument("kind", choices=["purchases", "trips"])
    for name in ("--landing", "--sink", "--checkpoint"):
        ingest.add_argument(name, required=True)
    ingest.add_argument("--max-files", type=int)
    ingest.add_argument("--max-file-age", default=MAX_FILE_AGE, help="leave out files this much older than the newest one")
    ingest.add_argument("--distinct-files", action="store_true", help="store redelivered files once")
    ingest.add_argument("--once", action="store_true")

    run_live = sub.add_parser("live", help="keep a dashboard metric current as files land")
    run_live.add_argument("metric", choices=sorted(LIVE_METRICS))
    for name in ("--landing", "--out", "--checkpoint"):
        run_live.add_argument(name, required=True)
    run_live.add_argument("--max-files", type=int)
    run_live.add_argument("--max-file-age", default=MAX_FILE_AGE)
    run_live.add_argument("--once", action="store_true")

    report = sub.add_parser("report", help="one dashboard refresh from a sink snapshot")
    report.add_argument("kind", choices=["purchases", "trips"])
    report.add_argument("--sink", required=True)
    report.add_argument("--out", required=True)
    report.add_argument("--city")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session(master=args.master)
    trigger = {"availableNow": True} if getattr(args, "once", False) else None
    if args.command == "sales":
        audit = sales_jobs.run_sales_pipeline(spark, args.csv, args.root)
        print(json.dumps({"raw_count": audit.raw_count, "clean_count": audit.clean_count,
                          "removed_count": audit.removed_count}))
    elif args.command == "add-sales":
        print(json.dumps(asdict(add_sales_export(spark, args.csv, args.root))))
    elif args.command == "publish":
        sales_jobs.publish_kpis(spark, args.root)
    elif args.command == "ingest":
        start = ingest_purchases if args.kind == "purchases" else ingest_trips
        options = {"max_files": args.max_files, "max_file_age": args.max_file_age, "distinct_files": args.distinct_files}
        if trigger:
            options["trigger"] = trigger
        start(spark, args.landing, args.sink, args.checkpoint, **options).awaitTermination()
    elif args.command == "live":
        kind, metric = LIVE_METRICS[args.metric]
        stream = purchase_stream if kind == "purchases" else trip_stream
        records = stream(spark, args.landing, args.max_files, args.max_file_age)
        if isinstance(metric, live.LiveLatest):
            query = live.start_live_latest(metric, records, args.out, args.checkpoint, trigger)
        else:
            query = live.start_live(metric, records, args.out, args.checkpoint, trigger)
        query.awaitTermination()
    elif args.command == "report":
        if args.kind == "purchases":
            outputs = reports.purchase_report(read_snapshot(spark, args.sink, PURCHASE_SCHEMA), args.city)
        else:
            outputs = reports.trip_report(read_snapshot(spark, args.sink, TRIP_SCHEMA))
        reports.write_report(outputs, args.out)


if __name__ == "__main__":
    main()
