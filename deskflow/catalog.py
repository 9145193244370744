"""Index of every query and job report by name.

Used by the command line (``python -m deskflow``) and by the tests.  A
query is a module-level function with the query's name; its reference SQL
for DuckDB, where the result can be stated in SQL, is the module constant
``<NAME>_SQL`` beside it.
"""

from __future__ import annotations

import importlib
from collections.abc import Callable

from deskflow.output_schemas import OUTPUT_COLUMNS

MODULES = (
    "deskflow.plans.access",
    "deskflow.plans.accounts",
    "deskflow.plans.members",
    "deskflow.plans.bookings",
    "deskflow.plans.billing",
    "deskflow.plans.presence",
    "deskflow.jobs.access_jobs",
    "deskflow.jobs.membership_jobs",
    "deskflow.jobs.booking_jobs",
    "deskflow.jobs.billing_jobs",
    "deskflow.jobs.requests",
    "deskflow.jobs.quality",
    "deskflow.jobs.changes",
    "deskflow.jobs.nightly",
    "deskflow.operators.intervals",
    "deskflow.streaming.feeds",
    "deskflow.jobs.enrollment",
)


def _modules():
    for name in MODULES:
        try:
            yield importlib.import_module(name)
        except ModuleNotFoundError as err:
            if err.name != name:
                raise


def queries() -> dict[str, Callable]:
    found = {}
    for mod in _modules():
        for name in OUTPUT_COLUMNS:
            fn = getattr(mod, name, None)
            if callable(fn):
                found[name] = fn
        for name in getattr(mod, "EXTRA_QUERIES", ()):
            found[name] = getattr(mod, name)
    return found


def reference_sql() -> dict[str, str]:
    found = {}
    for mod in _modules():
        for name in OUTPUT_COLUMNS:
            sql = getattr(mod, f"{name.upper()}_SQL", None)
            if sql:
                found[name] = sql
    return found
