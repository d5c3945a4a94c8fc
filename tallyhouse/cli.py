"""Command-line interface: ``python -m tallyhouse <area> <command> <folder> [options]``.

Each entry point is exposed as a command, with its keyword arguments as options.
"""

import argparse
import inspect
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import ModuleType, NoneType, UnionType

from pyspark.sql import DataFrame

from tallyhouse.cafes import audits as cafe_audits
from tallyhouse.cafes import insights as cafe_insights
from tallyhouse.cafes import queries as cafe_queries
from tallyhouse.cars import audits as car_audits
from tallyhouse.cars import insights as car_insights
from tallyhouse.cars import queries as car_queries
from tallyhouse.food import assortment, lookups
from tallyhouse.food import audits as food_audits
from tallyhouse.food import insights as food_insights
from tallyhouse.food import queries as food_queries
from tallyhouse.plans import ad_hoc
from tallyhouse.plans import audits as table_audits
from tallyhouse.session import build_session
from tallyhouse.staff import audits as staff_audits
from tallyhouse.staff import insights as staff_insights
from tallyhouse.staff import queries as staff_queries
from tallyhouse.streaming import queries as stream_queries

AREAS = {
    "cars": (car_queries, car_audits, car_insights),
    "cafes": (cafe_queries, cafe_audits, cafe_insights),
    "staff": (staff_queries, staff_audits, staff_insights),
    "food": (food_queries, lookups, food_audits, food_insights, assortment),
    "streams": (stream_queries,),
    "tables": (table_audits, ad_hoc),
}

Areas = Mapping[str, Sequence[ModuleType]]
EntryPoint = Callable[..., DataFrame]


def get_entry_points(module: ModuleType) -> list[EntryPoint]:
    """Return the public functions that a module defines."""
    return [
        member
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    ]


def main(argv: Sequence[str] | None = None, areas: Areas = AREAS) -> None:
    """Run one command, and show its result or write it to ``--output``."""
    options = vars(_build_parser(areas).parse_args(argv))
    entry_point, output_path, num_rows = (
        options.pop(name) for name in ("run", "output", "rows")
    )
    result = entry_point(build_session(), **options)
    if output_path is None:
        result.show(num_rows, truncate=False)
    else:
        result.write.parquet(output_path)


def _build_parser(areas: Areas) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Back-office jobs on Spark."
    )
    area_parsers = parser.add_subparsers(required=True)
    for area, modules in areas.items():
        commands = area_parsers.add_parser(area).add_subparsers(
            required=True, metavar="command"
        )
        for module in modules:
            for entry_point in get_entry_points(module):
                doc = inspect.getdoc(entry_point)
                name = entry_point.__name__.replace("_", "-")
                summary = doc.splitlines()[0]
                _add_options(
                    commands.add_parser(name, help=summary, description=doc),
                    entry_point,
                )
    return parser


def _add_options(parser: argparse.ArgumentParser, entry_point: EntryPoint) -> None:
    _, *parameters = inspect.signature(entry_point).parameters.values()
    for parameter in parameters:
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name)
        else:
            flag = f"--{parameter.name.replace('_', '-')}"
            kwargs = _get_argparse_kwargs(parameter.annotation)
            parser.add_argument(
                flag, default=parameter.default, help="default: %(default)s", **kwargs
            )
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show otherwise"
    )
    parser.set_defaults(run=entry_point)


def _get_argparse_kwargs(annotation: object) -> dict[str, object]:
    """Return the ``add_argument`` keyword arguments for parsing a value of the annotated type."""
    origin = typing.get_origin(annotation)
    type_args = typing.get_args(annotation)
    if origin is UnionType:
        parse = _get_argparse_kwargs(
            next(arg for arg in type_args if arg is not NoneType)
        )["type"]
        return {"type": lambda text: None if text == "none" else parse(text)}
    if origin is Sequence:
        return {"nargs": "+", **_get_argparse_kwargs(type_args[0])}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {
        "type": (
            annotation.fromisoformat if annotation in (date, datetime) else annotation
        )
    }
