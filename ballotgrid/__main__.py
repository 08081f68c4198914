"""Run one job from the command line, or list them all."""

import argparse
import ast
import inspect
import sys
from collections.abc import Mapping, Sequence
from typing import get_args, get_origin, get_type_hints

from ballotgrid.jobs import Job, discover_jobs
from ballotgrid.session import build_session
from ballotgrid.sources.landing import read_landing_tables, list_unrecognized_files
from ballotgrid.sources.tables import Tables


def main(argv: Sequence[str] | None = None) -> None:
    jobs = discover_jobs()
    parser = argparse.ArgumentParser(prog="ballotgrid", description=__doc__)
    parser.add_argument(
        "job", nargs="?", choices=jobs, metavar="job", help="leave out to list the jobs"
    )
    parser.add_argument("--tables", help="folder of the Parquet input tables")
    parser.add_argument(
        "--landed",
        help="folder of raw files, which take the place of the matching tables",
    )
    parser.add_argument("--out", help="folder that the job publishes to")
    parser.add_argument(
        "--save",
        help="new folder for the returned rows as Parquet; without it a few are shown",
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter, or a field",
    )
    args = parser.parse_args(argv)
    if not args.job:
        print(
            "\n".join(
                f"{name:29} {inspect.getdoc(job).splitlines()[0]}"
                for name, job in jobs.items()
            )
        )
        return

    job = jobs[args.job]
    if not args.tables and not args.landed:
        parser.error("give the input with --tables, --landed or both")
    try:
        job_kwargs = _parse_job_arguments(
            job, args.set + ([f"out_dir={args.out}"] if args.out else [])
        )
    except ValueError as error:
        parser.error(str(error))

    spark = build_session()
    landing_tables = read_landing_tables(spark, args.landed) if args.landed else {}
    if args.landed:
        for (path,) in list_unrecognized_files(spark, args.landed).toLocalIterator():
            print(
                f"passed over, as its path names no response: {path}", file=sys.stderr
            )
    result_df = job(spark, Tables(spark, args.tables, **landing_tables), **job_kwargs)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=40)


def _parse_job_arguments(job: Job, overrides: Sequence[str]) -> dict[str, object]:
    """Parse `name=value` overrides into keyword arguments for the job.

    Dotted names set nested named tuple fields or mapping keys, as in `view.area.province=801`.
    """
    job_params = inspect.signature(job).parameters
    job_kwargs = {}
    for override in overrides:
        dotted_name, _, raw_value = override.partition("=")
        name, *path = dotted_name.split(".")
        if (
            name not in job_params
            or job_params[name].default is inspect.Parameter.empty
        ):
            raise ValueError(f"{job.__name__} has no parameter {name}")
        try:
            job_kwargs[name] = _apply_override(
                job_kwargs.get(name), job_params[name].annotation, path, raw_value
            )
        except (AttributeError, KeyError, SyntaxError, TypeError, ValueError):
            raise ValueError(
                f"{raw_value!r} is not a value for {dotted_name}"
            ) from None
    return job_kwargs


def _apply_override(
    value: object, type_hint: object, path: Sequence[str], raw_value: str
) -> object:
    """Return a copy of `value` with `raw_value` set at `path`, starting from a new instance if `value` is None.

    `raw_value` is used as is for string types (except "None") and parsed as a Python literal otherwise.
    """
    if not path:
        return (
            raw_value
            if type_hint in (str, str | None) and raw_value != "None"
            else _coerce_literal(ast.literal_eval(raw_value), type_hint)
        )
    key, *rest = path
    if get_origin(type_hint) is Mapping:
        return {
            **(value or {}),
            key: _apply_override(
                (value or {}).get(key), get_args(type_hint)[1], rest, raw_value
            ),
        }
    value = value or type_hint()
    return value._replace(
        **{
            key: _apply_override(
                getattr(value, key), get_type_hints(type_hint)[key], rest, raw_value
            )
        }
    )


def _coerce_literal(literal: object, type_hint: object) -> object:
    """Recursively convert the dicts in a literal to the mappings or named tuples that `type_hint` declares."""
    if get_origin(type_hint) is Mapping:
        return {
            str(key): _coerce_literal(value, get_args(type_hint)[1])
            for key, value in literal.items()
        }
    if hasattr(type_hint, "_fields"):
        return type_hint(
            **{
                key: _coerce_literal(value, get_type_hints(type_hint)[key])
                for key, value in literal.items()
            }
        )
    return literal


if __name__ == "__main__":
    main()
