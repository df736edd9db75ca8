"""Run a configured job: ``spark-submit balcao/__main__.py JOB SETTINGS.json``
or ``python -m balcao JOB SETTINGS.json``.

The settings file is the JSON form of the mapping the jobs take (see
:mod:`balcao.plans.jobs`); the session comes from ``spark-submit`` (or a local
one when run with ``python -m``). A failing job exits with a non-zero status.
"""

from __future__ import annotations

import argparse
import json
import logging
import sys

from pyspark.sql import SparkSession

from balcao.plans import jobs, ledger
from balcao.sources.lines import land_lines

JOBS = {
    "top_customers": jobs.run_top_customers,
    "top_customers_quarantine": jobs.run_top_customers_quarantine,
    "declined_legitimate": jobs.run_declined_legitimate,
    "bonus_declared": jobs.run_bonus_declared,
    "bonus_inferred": jobs.run_bonus_inferred,
    "ingest_customers": jobs.run_ingest_customers,
    "ingest_payments": jobs.run_ingest_payments,
    "merge_customers": jobs.merge_customers,
    "merge_orders": jobs.merge_orders,
    "settle_orders": ledger.run_settle_orders,
    "customer_profile": ledger.run_customer_profile,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="balcao", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted([*JOBS, "land_lines"]))
    parser.add_argument("settings", help="JSON file with the job settings")
    args = parser.parse_args(argv)
    with open(args.settings, encoding="utf-8") as fh:
        settings = json.load(fh)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    name = settings.get("spark", {}).get("app_name", f"balcao-{args.job}")
    spark = SparkSession.builder.appName(name).getOrCreate()
    try:
        if args.job == "land_lines":
            result = land_lines(spark, settings["paths"]["source"], settings["paths"]["table"])
        else:
            result = JOBS[args.job](spark, settings)
            if hasattr(result, "count") and not isinstance(result, (str, tuple)):
                result = f"{result.count()} rows"
        logging.getLogger("balcao").info("%s finished: %s", args.job, result)
        return 0
    except Exception:
        logging.getLogger("balcao").exception("%s failed", args.job)
        return 1
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main())
