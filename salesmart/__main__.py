"""Run one job from the command line.

    python -m salesmart JOB SOURCE_DIR [--out PATH] [--master local[8]]

Without ``--out`` the first rows are printed; with it the result is written
as Parquet, replacing earlier contents.
"""

from __future__ import annotations

import argparse
import inspect

from salesmart import build_session, jobs


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]}


def main(argv: list[str] | None = None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m salesmart", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("source_dir", help="folder holding the source extracts as Parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    result = known[args.job](spark, args.source_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
