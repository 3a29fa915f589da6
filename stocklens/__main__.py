"""Command line: run one query over a folder of tables.

    python -m stocklens forecast_summary /data/inventory --show 20
    python -m stocklens category_sales /data/inventory --out /data/reports/category_sales

The query is looked up by name among the ``(spark, root)`` functions of
``stocklens.plans``. With ``--out`` the result is written as Parquet;
otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

PLAN_MODULES = ("forecasting", "inventory", "sales", "ledger", "alerts", "catalog", "jobs",
                "streams")


def find_query(name: str):
    for module_name in PLAN_MODULES:
        module = importlib.import_module(f"stocklens.plans.{module_name}")
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"no query named {name!r}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="stocklens", description=__doc__.splitlines()[0])
    parser.add_argument("query")
    parser.add_argument("root", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    from stocklens.session import build_session

    spark = build_session("stocklens-cli", master=args.master)
    result = find_query(args.query)(spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
