"""Command line: run one batch job over a folder of incident tables.

    spark-submit --py-files incidentlens.zip incidentlens/__main__.py best_defense_by_country /data/incidents --output /data/out/best_defense
    python -m incidentlens --list

Without ``--output`` the first rows are printed.  A core analysis can also
read a comma-separated file with a header line and write its text report:

    python -m incidentlens incidents_by_country --csv incidents.csv --report reports/by_country
"""

from __future__ import annotations

import argparse
import inspect

from incidentlens.plans import core, queries
from incidentlens.plans.reports import write_analysis_report
from incidentlens.sources.reports import read_incidents_csv


def available_jobs() -> dict:
    """Every public job of :mod:`incidentlens.plans.queries`."""
    jobs = {}
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == queries.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
            jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    from pyspark.sql import SparkSession

    from incidentlens.config import RECOMMENDED_CONF

    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="incidentlens", description="Run an incident analysis job.")
    parser.add_argument("job", nargs="?", choices=sorted(jobs))
    parser.add_argument("data_dir", nargs="?", help="folder holding incident_rows/lines/files.parquet")
    parser.add_argument("--output", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--csv", help="read incident records from this CSV file (core analyses only)")
    parser.add_argument("--report", help="write the analysis' text report to this folder (core analyses only)")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return
    if (args.csv or args.report) and args.job not in core.CORE_ANALYSES:
        parser.error("--csv and --report apply to the core analyses: " + ", ".join(core.CORE_ANALYSES))
    if not args.data_dir and not args.csv:
        parser.error("data_dir or --csv is required")
    spark = SparkSession.builder.appName(f"incidentlens-{args.job}").getOrCreate()
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    if args.csv:
        analysis, _ = core.CORE_ANALYSES[args.job]
        result = analysis(read_incidents_csv(spark, args.csv))
    else:
        result = jobs[args.job](spark, args.data_dir)
    if args.report:
        write_analysis_report(args.job, result, args.report)
        return
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
