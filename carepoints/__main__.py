"""Run one job over a folder of tables.

    python -m carepoints list
    python -m carepoints doctor_point_summary /data/hospital --show 20
    python -m carepoints doctor_point_report /data/hospital --out /data/reports/2025q1 \\
        --param date_from=2025-01-01 --param date_to=2025-03-31
    python -m carepoints run_rate_edits /data/hospital --param target=/data/changes --param version=2025-04-01 \\
        --param edits=/data/inbox/edits.parquet --param officers=/data/hospital/officer.parquet
    python -m carepoints report_total "jdbc:postgresql://db/hospital?user=reader"

The tables come from a folder or, given a JDBC address, from a database;
streaming, incremental and change jobs read folders only. Parameters take the
type that the job declares: numbers, ISO times, lists with commas
(``selected=4,9``), or the path of a Parquet table.
With ``--out`` the result is written as Parquet to a new folder (an existing
folder is an error, never replaced); otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame

from carepoints.plans import catalog, continuous, edits, people, reports
from carepoints.plans import jobs as changes
from carepoints.session import build_session, ensure_checkpoint_dir
from carepoints.sources.jdbc import JdbcTables


def jobs() -> dict:
    """Every job function of the plans modules that takes (spark, root, ...)."""
    found = {}
    for module in (reports, catalog, edits, people, continuous, changes):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"] and fn is not changes.published_tables:
                found[name] = fn
    return found


# A value of each type that parameters without a default are declared with.
_EXAMPLES = {"dt.datetime": dt.datetime.min, "int | None": 0, "Iterable[int]": (0,)}


def _example(param: inspect.Parameter) -> object:
    """A value of the parameter's type: its default or, where that says nothing, one for its annotation."""
    return _EXAMPLES.get(param.annotation) if param.default in (param.empty, None) else param.default


def _like(default: object, value: str) -> object:
    """``value`` in the type of ``default``; text where there is no default."""
    if isinstance(default, (tuple, list)):
        return [_like(default[0] if default else None, part.strip()) for part in value.split(",") if part.strip()]
    if isinstance(default, dt.datetime):
        return dt.datetime.fromisoformat(value)
    return type(default)(value) if isinstance(default, (int, float)) else value


def _parse_params(job: Callable, items: list[str]) -> dict[str, object]:
    known = dict(list(inspect.signature(job).parameters.items())[2:])
    out = {}
    for item in items:
        key, sep, value = item.partition("=")
        if not sep:
            raise SystemExit(f"--param needs NAME=VALUE, got {item!r}")
        if key not in known:
            raise SystemExit(f"unknown parameter {key!r}; this job takes: {', '.join(known) or 'none'}")
        try:
            out[key] = _like(_example(known[key]), value)
        except ValueError as exc:
            raise SystemExit(f"--param {item}: {exc}") from exc
    missing = [name for name, param in known.items() if param.default is param.empty and name not in out]
    if missing:
        raise SystemExit(f"this job needs --param for: {', '.join(missing)}")
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m carepoints", description="Run one carepoints job.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("root", nargs="?", help="folder holding the tables, or a JDBC address")
    parser.add_argument("--out", help="new folder to write the result to, as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--param", action="append", default=[], help="job parameter as NAME=VALUE")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: as configured")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.job == "list":
        for name in sorted(registry):
            print(name)
        return 0
    if args.job not in registry or not args.root:
        parser.error(f"unknown job {args.job!r} or missing root; try 'list'")
    job = registry[args.job]
    from_database = args.root.startswith("jdbc:")
    if from_database and job.__module__ in (continuous.__name__, changes.__name__):
        parser.error(f"{args.job} reads a folder, not a database")
    params = _parse_params(job, args.param)
    spark = build_session(f"carepoints-{args.job}", master=args.master)
    if job.__module__ == changes.__name__:
        ensure_checkpoint_dir(spark)
    for name, param in inspect.signature(job).parameters.items():
        if name in params and str(param.annotation).startswith("DataFrame"):
            params[name] = spark.read.parquet(params[name])
    result = job(spark, JdbcTables(spark, args.root) if from_database else args.root, **params)
    if not isinstance(result, DataFrame):
        print(result)
    elif args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
