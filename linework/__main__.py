"""Command line: run any job over a folder of landed tables.

    python -m linework list
    python -m linework run word_count --data /data/landed --out /data/out/word_count
    python -m linework run sort_by_age_total --data /data/landed --out /tmp/x --param n=16

The result is written as Parquet to a new folder (an existing one is refused).
"""

from __future__ import annotations

import argparse
import inspect

from linework.plans import (departments, exports, history, joins, release, scheduled, sorts,
                            staff, vocabulary, words)

MODULES = (staff, departments, history, release, words, vocabulary, joins, sorts, exports,
           scheduled)


def jobs() -> dict:
    """Every job of the form ``job(spark, data_dir, ...) -> DataFrame``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"] and not name.startswith(("write", "store")):
                found[name] = fn
    return found


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="linework")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", required=True, help="new folder for the result")
    run.add_argument("--param", action="append", default=[], help="job parameter k=v")
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()[0]
            print(f"{name}: {doc}")
        return
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'python -m linework list'")
    from linework.session import build_session
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(master=args.master, app_name=f"linework {args.job}")
    result = available[args.job](spark, args.data, **{k: _value(v) for k, v in params.items()})
    result.write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
