"""Derive command-line options from a job's keyword parameters, so each is declared only once."""

import inspect
import re
from argparse import SUPPRESS, ArgumentParser, Namespace
from collections.abc import Callable, Iterator, Mapping
from dataclasses import fields, is_dataclass, replace
from datetime import date, datetime, timedelta
from types import UnionType
from typing import Any, get_args

_TIME_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def duration(text: str) -> timedelta:
    """Parse a duration such as `30s`, `90m`, `-5h` or `1.5d`."""
    match = re.fullmatch(r"(-?[\d.]+)([smhd])", text)
    if not match:
        raise ValueError(f"not a length of time: {text!r}")
    return timedelta(**{_TIME_UNITS[match[2]]: float(match[1])})


def pair(text: str) -> tuple[str, str]:
    """Parse `name=value` into a tuple."""
    name, value = text.split("=", 1)
    return name, value


def pairs(text: str) -> dict[str, str]:
    """Parse `name=value,name=value` into a dict."""
    return dict(map(pair, text.split(",")))


# Maps each parameter type to its converter and the metavar shown in the help text.
_OPTION_TYPES = {
    str: (str, "TEXT"),
    int: (int, "N"),
    float: (float, "NUMBER"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    datetime: (datetime.fromisoformat, "YYYY-MM-DD[THH]"),
    timedelta: (duration, "30s|90m|3h|1d"),
    Mapping[str, str]: (pairs, "NAME=VALUE,..."),
}


def add_job_options(parser: ArgumentParser, job: Callable) -> None:
    """Add an option per setting (`--max-age` for `max_age`); unsupported types are Python-only."""
    for name, annotation, default in _iter_settings(job):
        option_type = (
            get_args(annotation)[0] if isinstance(annotation, UnionType) else annotation
        )
        if option_type in _OPTION_TYPES:
            converter, metavar = _OPTION_TYPES[option_type]
            help_text = None if default is None else f"default: {_as_text(default)}"
            flag = f"--{name.replace('_', '-')}"
            parser.add_argument(
                flag, type=converter, metavar=metavar, default=SUPPRESS, help=help_text
            )


def get_job_arguments(job: Callable, options: Namespace) -> dict[str, Any]:
    """Build the keyword arguments for `job` from the parsed command-line options."""
    overrides, kwargs = vars(options), {}
    for name, parameter in _optional_parameters(job).items():
        if is_dataclass(default := parameter.default):
            field_names = overrides.keys() & {field.name for field in fields(default)}
            kwargs[name] = replace(
                default, **{field: overrides[field] for field in field_names}
            )
        elif name in overrides:
            kwargs[name] = overrides[name]
    return kwargs


def _optional_parameters(job: Callable) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(job).parameters
    return {
        name: param
        for name, param in parameters.items()
        if param.default is not param.empty
    }


def _iter_settings(job: Callable) -> Iterator[tuple[str, Any, Any]]:
    """Yield (name, type, default) per optional parameter, expanding dataclasses into fields."""
    for name, parameter in _optional_parameters(job).items():
        if is_dataclass(default := parameter.default):
            for field in fields(default):
                yield field.name, field.type, getattr(default, field.name)
        else:
            yield name, parameter.annotation, default


def _as_text(value: Any) -> str:
    if isinstance(value, timedelta):
        return f"{value / timedelta(hours=1):g}h"
    if isinstance(value, Mapping):
        return ",".join(f"{name}={item}" for name, item in value.items())
    return str(value)
