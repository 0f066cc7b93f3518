"""Command line: run one phase of one entity against a lake root.

    python -m farebox yellow extract --lake /lake --tables /tables
    python -m farebox yellow extract --lake /lake --source-root https://host/data --landing /landing
    python -m farebox yellow transform --lake /lake
    python -m farebox yellow quality_check --lake /lake
    python -m farebox trip_data transform --lake /lake --zones-csv /aux/lat_lon.csv
    python -m farebox curated transform --lake /lake --input-gb 20000 --files-per-period auto
    python -m farebox yellow transform --lake /lake --first 2019-03 --last 2019-04
    python -m farebox curated export --lake /lake --jdbc-url jdbc:postgresql://host/trips --years 2018 2020

A failed blocking quality check exits with status 1.
"""

from __future__ import annotations

import argparse
import sys

from farebox.operators.cleaning import month_range
from farebox.operators.quality import QualityGateError
from farebox.plans import phases
from farebox.plans.layers import FIRST_PERIOD, LAST_PERIOD
from farebox.session import build_session


def period(text: str) -> tuple[int, int]:
    year, month = map(int, text.split("-"))
    return year, month


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="farebox", description=__doc__.split("\n")[0])
    p.add_argument("entity", choices=phases.ENTITIES)
    p.add_argument("phase", choices=phases.PHASES)
    p.add_argument("--lake", required=True, help="lake root folder")
    p.add_argument("--tables", help="folder of source tables (<name>.parquet)")
    p.add_argument("--source-root", help="URL root of the monthly source files")
    p.add_argument("--landing", help="landing folder for fetched files")
    p.add_argument("--zones-csv", help="zone lookup text file")
    p.add_argument("--master", help="Spark master, e.g. local[8]")
    p.add_argument("--input-gb", type=float,
                   help="size of the data the phase reads, to size shuffle partitions (about 256 MB each)")
    p.add_argument("--first", type=period, help="first month to process, as 2019-03; all others stay as they are")
    p.add_argument("--last", type=period, help="last month to process (default: the first)")
    p.add_argument("--files-per-period", default="5", help="files of a curated month, or auto")
    p.add_argument("--jdbc-url", help="database that the export phase writes to")
    p.add_argument("--schema", default="public", help="database schema of the export")
    p.add_argument("--years", type=int, nargs="+", default=[2018, 2020], help="file years to export")
    args = p.parse_args(argv)
    first, last = args.first or FIRST_PERIOD, args.last or args.first or LAST_PERIOD
    periods = month_range(first, last) if args.first or args.last else None
    files = args.files_per_period if args.files_per_period == "auto" else int(args.files_per_period)
    input_bytes = int(args.input_gb * 2 ** 30) if args.input_gb else None
    spark = build_session(f"farebox-{args.entity}-{args.phase}", master=args.master, input_bytes=input_bytes)
    try:
        if args.phase == "extract":
            print(phases.extract(spark, args.entity, args.lake, args.tables, args.source_root, args.landing,
                                 first, last))
        elif args.phase == "transform":
            print(phases.transform(spark, args.entity, args.lake, args.tables, args.zones_csv, periods, files))
        elif args.phase == "export":
            print(phases.export(spark, args.lake, args.jdbc_url, args.schema, years=args.years))
        else:
            phases.quality_check(spark, args.entity, args.lake).show(truncate=False)
    except QualityGateError as e:
        print(e, file=sys.stderr)
        return 1
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
