"""Run one analysis over a folder of Parquet tables and save or show its result.

    python -m quarry popular_words /data/search --out /data/out/popular_words
    python -m quarry title_coverage_any /data/search --show 20
    python -m quarry --list

The data folder holds ``query_log``, ``log_lines``, ``title_lines`` and
``stop_words`` as ``<name>.parquet``. The output folder must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from quarry import jobs
from quarry.session import build_session


def analyses() -> dict:
    """Every analysis in :mod:`quarry.jobs`, by name."""
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="quarry", description=__doc__.splitlines()[0])
    p.add_argument("analysis", nargs="?")
    p.add_argument("data_dir", nargs="?")
    p.add_argument("--out", help="folder to write the result to")
    p.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    p.add_argument("--show", type=int, default=0, help="print this many rows")
    p.add_argument("--list", action="store_true", help="list the analyses")
    a = p.parse_args(argv)
    table = analyses()
    if a.list:
        print("\n".join(sorted(table)))
        return
    if a.analysis not in table or not a.data_dir:
        p.error("give an analysis name (see --list) and a data folder")
    spark = build_session(f"quarry-{a.analysis}")
    result = table[a.analysis](spark, a.data_dir)
    if a.out:
        writer = result.write.mode("errorifexists")
        if a.format == "csv":
            writer = writer.option("header", True)
        writer.format(a.format).save(a.out)
    if a.show or not a.out:
        result.show(a.show or 20, truncate=False)


if __name__ == "__main__":
    main(sys.argv[1:])
