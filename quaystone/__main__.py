"""Run one job from the command line.

    python -m quaystone <job> <data_dir> [--out PATH] [--format parquet|json|csv] [--show N]

``<job>`` is a ``(spark, data_dir)`` job of ``quaystone.plans`` written as
``module.function`` (for example ``hourly.songplays_by_title_artist_length``).
The result is written to ``--out`` or, without it, its first rows are shown.
The session comes from ``spark-submit`` settings (or local mode when run
directly); jobs that write work tables need ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import importlib

from quaystone.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quaystone", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="module.function under quaystone.plans")
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)
    module, function = args.job.rsplit(".", 1)
    job = getattr(importlib.import_module(f"quaystone.plans.{module}"), function)
    spark = build_session()
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").format(args.format).option("header", "true").save(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
