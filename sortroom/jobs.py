"""Job discovery for the CLI and schedulers."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from sortroom.plans import (
    build_queue,
    classifiers,
    corpus,
    dashboards,
    diagnostics,
    evaluation,
    exchange,
    inbox,
    model_output,
    onboarding,
    registry_upkeep,
    releases,
    taggers,
    training_sets,
)
from sortroom.streaming import examples, mail, model_events

_JOB_MODULES = (
    corpus,
    exchange,
    training_sets,
    classifiers,
    taggers,
    releases,
    build_queue,
    inbox,
    onboarding,
    model_output,
    evaluation,
    diagnostics,
    dashboards,
    registry_upkeep,
    examples,
    mail,
    model_events,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions that take ``(spark, data)``, keyed by name."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data"]
    }
