"""Run one job from the command line and store its result.

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared/checkpoints --py-files tessera.zip \\
        tessera/__main__.py trip_borough_report --tables hdfs:///warehouse/tables --out hdfs:///reports/borough

or, where PySpark and the package are installed, ``python -m tessera trip_borough_report ...``.
The job is looked up by name in the plan and generator modules; its result is written as Parquet
(or CSV / JSON) to ``--out``.
"""

from __future__ import annotations

import argparse
import importlib
from collections.abc import Callable, Sequence

# Job modules and the name prefixes of the jobs they hold; each job takes (spark, tables_dir).
JOB_MODULES = {
    "tessera.plans.trips": ("trip_",),
    "tessera.plans.trip_planning": ("trip_",),
    "tessera.plans.shop": ("shop_",),
    "tessera.plans.retail": ("retail_",),
    "tessera.plans.staff": ("staff_",),
    "tessera.plans.people": ("people_",),
    "tessera.plans.inventory": ("sku_", "inventory_"),
    "tessera.plans.clicks": ("click_",),
    "tessera.plans.university": ("enrollment_",),
    "tessera.plans.feeds": ("feed_",),
    "tessera.generators.tables": ("gen_",),
}


def find_job(name: str) -> Callable:
    """The job function called ``name`` in one of the job modules."""
    for module_name, prefixes in JOB_MODULES.items():
        if name.startswith(prefixes):
            job = getattr(importlib.import_module(module_name), name, None)
            if callable(job):
                return job
    raise SystemExit(f"no job called {name}")


def job_names() -> list[tuple[str, str]]:
    """Every job name with the first line of its description."""
    import inspect

    found = []
    for module_name, prefixes in JOB_MODULES.items():
        module = importlib.import_module(module_name)
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module_name and name.startswith(prefixes):
                found.append((name, (inspect.getdoc(fn) or "").split("\n")[0]))
    return sorted(found)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tessera", description="Run one tessera job and store its result.")
    parser.add_argument("job", nargs="?", help="job name, e.g. trip_borough_report")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="folder to write the result to (replaced)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)
    if args.list:
        for name, about in job_names():
            print(f"{name:40s} {about}")
        return
    if not (args.job and args.tables and args.out):
        parser.error("a job name, --tables and --out are required")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tessera {args.job}").getOrCreate()
    result = find_job(args.job)(spark, args.tables)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.format(args.format).save(args.out)


if __name__ == "__main__":
    main()
