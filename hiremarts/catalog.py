"""Registry of jobs that can be run by name: every exported function that takes a session and a source."""

import importlib
import inspect
from collections.abc import Callable, Iterable
from datetime import date, datetime, timedelta
from fractions import Fraction

from pyspark.sql import DataFrame

_JOB_MODULES = (
    "sources",
    "marts",
    "marts.tracing",
    "plans",
    "audits",
    "reports",
    "history",
    "network",
    "models",
)

# String parsers, keyed by the type of the parameter's default. Durations are specified in days.
_PARAMETER_PARSERS = {
    int: int,
    float: float,
    Fraction: Fraction,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    timedelta: lambda days: timedelta(float(days)),
    str: str,
    type(None): str,
}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    registry = {}
    for module in (
        importlib.import_module(f"hiremarts.{name}") for name in _JOB_MODULES
    ):
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if (
                function.__module__.startswith(module.__name__)
                and not name.startswith("_")
                and _is_job(function)
            ):
                registry[name] = function
    return registry


def parse_parameters(job: Callable, settings: Iterable[str]) -> dict[str, object]:
    """Turn texts such as ``cutoff=2025-06-01`` into keyword arguments for ``job``."""
    parameters = inspect.signature(job).parameters.values()
    parsers = {
        param.name: _PARAMETER_PARSERS[type(param.default)]
        for param in parameters
        if type(param.default) in _PARAMETER_PARSERS
    }
    raw_values = dict(setting.partition("=")[::2] for setting in settings)
    if unknown := raw_values.keys() - parsers.keys():
        raise ValueError(
            f"{job.__name__} has no parameter {sorted(unknown)}; it takes {list(parsers)}"
        )
    return {name: parsers[name](raw_value) for name, raw_value in raw_values.items()}


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "source"] and signature.return_annotation is DataFrame
