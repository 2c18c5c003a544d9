"""Index of the named jobs, for command-line runs and tests."""

from __future__ import annotations

from prospecta.jobs import extraction, graphs_models, invoices, prospecting, quality, streams


def _jobs_of(module) -> dict:
    return {
        name: fn
        for name, fn in vars(module).items()
        if not name.startswith("_") and callable(fn) and getattr(fn, "__module__", "") == module.__name__
        and not isinstance(fn, type)
    }


JOBS = {}
for _module in (prospecting, quality, invoices, extraction, graphs_models, streams):
    JOBS.update(_jobs_of(_module))
