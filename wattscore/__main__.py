"""Command line: run a job over a folder of input tables.

    python -m wattscore run accuracy_report --tables /data/inputs --out /data/out/report
    python -m wattscore publish --tables /data/inputs --table /data/published/accuracy \
        --start "2025-03-03 00:00:00" --end "2025-04-28 00:00:00"
"""

from __future__ import annotations

import argparse
import json

from wattscore import jobs
from wattscore.config import DEFAULT_WINDOW, RunWindow
from wattscore.plans.publish import ReportTable, publish_report
from wattscore.plans.report import ReportInputs, observed_counts, report_stages
from wattscore.session import build_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="wattscore")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run one job with default parameters and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("--tables", required=True)
    run.add_argument("--out", required=True)
    pub = sub.add_parser("publish", help="compute the report and restate its window in a published table")
    pub.add_argument("--tables", required=True)
    pub.add_argument("--table", required=True)
    pub.add_argument("--start", default=str(DEFAULT_WINDOW.start))
    pub.add_argument("--end", default=str(DEFAULT_WINDOW.end))
    pub.add_argument("--since", help="count only metered documents changed since then; hours without one leave the report")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.command == "run" and args.job == "accuracy_report":
        inputs, observed = ReportInputs.from_folder(spark, args.tables), {}
        stages = report_stages(inputs, observe=observed)
        stages.report.write.mode("overwrite").parquet(args.out)
        print(json.dumps({"stage_rows": observed_counts(stages, observed)}))
    elif args.command == "run":
        getattr(jobs, args.job)(spark, args.tables).write.mode("overwrite").parquet(args.out)
    else:
        window = RunWindow(args.start, args.end, args.since)
        manifest = publish_report(ReportTable(spark, args.table), ReportInputs.from_folder(spark, args.tables), window)
        print(json.dumps({"version": manifest["version"], "metrics": manifest["metrics"]}))


if __name__ == "__main__":
    main()
