"""Run one job from the command line."""

import argparse
import dataclasses
import inspect
import json
from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal
from types import UnionType
from typing import get_args

from claimloom.catalog import JOBS, Job
from claimloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_intermixed_args(argv)
    job = JOBS[args.job]
    try:
        parameters = _parse_parameters(
            job, args.parameters + ([f"output={args.output}"] if args.output else [])
        )
    except (ValueError, TypeError, ArithmeticError) as exc:
        parser.error(str(exc))
    result_df = job(build_session(args.job), args.source, **parameters)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    jobs = "\n".join(
        f"  {name}: {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        "claimloom",
        description=__doc__,
        epilog=f"jobs:\n{jobs}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="job")
    parser.add_argument(
        "source", help="a folder of tables, or the output folder of an earlier job"
    )
    parser.add_argument(
        "parameters",
        nargs="*",
        metavar="name=value",
        help="lists, rules and filters as JSON",
    )
    parser.add_argument("--output", help="the folder for what the job writes")
    parser.add_argument(
        "--result",
        help="a new folder for the job's result, which is otherwise previewed",
    )
    return parser


def _parse_parameters(job: Job, assignments: Sequence[str]) -> dict[str, object]:
    job_params = dict(list(inspect.signature(job).parameters.items())[2:])
    parameters = {}
    for name, _, raw_value in (assignment.partition("=") for assignment in assignments):
        if name not in job_params:
            raise ValueError(
                f"{job.__name__} has no parameter {name}; it takes: {', '.join(job_params) or 'none'}"
            )
        try:
            value = json.loads(raw_value)
        except json.JSONDecodeError:
            value = raw_value
        parameters[name] = _coerce_value(value, job_params[name].annotation)
    return parameters


def _coerce_value(value: object, annotation: object) -> object:
    """Convert a JSON value to the parameter's annotated type, such as a date, decimal or dataclass."""
    target_type = (
        get_args(annotation)[0] if isinstance(annotation, UnionType) else annotation
    )
    if value is None:
        return None
    if target_type in (date, datetime):
        return target_type.fromisoformat(value)
    if target_type in (Decimal, str):
        return target_type(str(value))
    if dataclasses.is_dataclass(target_type):
        field_types = {
            field.name: field.type for field in dataclasses.fields(target_type)
        }
        return target_type(
            **{
                name: _coerce_value(item, field_types.get(name))
                for name, item in dict(value).items()
            }
        )
    return value
