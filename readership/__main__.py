"""Command line: list the reports or run one and write its rows as Parquet.

    python -m readership list
    python -m readership run weekly_active_history --root /data/sources --out /data/out/wah \
        --param as_of=2022-12-26
"""

from __future__ import annotations

import argparse
import inspect
import sys

from readership.plans import content, facts, monthly, quality, referral, scorecard, subscribers, summaries, weekly, weekly_review
from readership.session import build_session

MODULES = (weekly, weekly_review, subscribers, referral, content, monthly, scorecard, quality, summaries, facts)


def reports() -> dict:
    """Report functions of the plan modules: public functions whose first two arguments are (spark, root)."""
    out = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            signature = inspect.signature(fn)
            if list(signature.parameters)[:2] == ["spark", "root"] and signature.return_annotation == "DataFrame":
                out[name] = fn
    return out


def typed_params(fn, pairs: list[str]) -> dict:
    """``name=value`` pairs converted to the type of each parameter's default."""
    defaults = {k: v.default for k, v in inspect.signature(fn).parameters.items()}
    out = {}
    for pair in pairs:
        name, value = pair.split("=", 1)
        if name not in defaults:
            raise SystemExit(f"unknown parameter {name!r}")
        default = defaults[name]
        if isinstance(default, bool):
            out[name] = value.strip().lower() in ("1", "true", "yes")
        elif isinstance(default, tuple):
            out[name] = tuple(value.split(","))
        elif isinstance(default, int):
            out[name] = int(value)
        elif isinstance(default, float):
            out[name] = float(value)
        else:
            out[name] = value
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="readership")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("report")
    run.add_argument("--root", required=True, help="folder holding <table>.parquet sources")
    run.add_argument("--out", required=True, help="where to write the report rows (Parquet, replaced)")
    run.add_argument("--param", action="append", default=[], help="name=value, e.g. as_of=2022-12-26")
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    table = reports()
    if args.command == "list":
        for name, fn in sorted(table.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.report not in table:
        parser.error(f"unknown report {args.report!r}; see 'list'")
    params = typed_params(table[args.report], args.param)
    spark = build_session(args.master)
    table[args.report](spark, args.root, **params).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
