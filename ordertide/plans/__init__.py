"""Entry points that run each job and report against a directory of tables.

Each plan takes ``(spark, tables_dir)`` and returns its result. Plans that write output also accept
``out_dir``. If it is set, the output persists there and later runs resume from it. Otherwise the
output goes to the shared scratch directory and is kept for the lifetime of the application.

Where possible, a companion ``*_sql`` module computes the same results in plain DuckDB SQL, as an
independent reference implementation for tests.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from ordertide.plans import (
    changes,
    fulfilment,
    health,
    models,
    orders,
    reading,
    relations,
    stores,
    trades,
    volume,
    windows,
)


def get_plans_by_name() -> dict[str, Callable]:
    """Return all plans, keyed by function name."""
    return {
        name: plan
        for module in (
            volume,
            windows,
            reading,
            health,
            changes,
            fulfilment,
            orders,
            trades,
            relations,
            stores,
            models,
        )
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and not name.startswith("_")
    }
