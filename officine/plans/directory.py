"""Registry of all plans by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from officine.plans import (
    audits,
    dashboard,
    history,
    learning,
    loads,
    market,
    products,
    steps,
    streams,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: plan
    for module in (
        loads,
        steps,
        streams,
        dashboard,
        products,
        history,
        audits,
        market,
        learning,
    )
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}
