"""Shipping Python functions to executors.

Functions passed to ``mapInPandas`` and ``applyInPandas`` are serialised with
cloudpickle. Registering this package for pickling by value sends their code with the
job, so executors do not need the package installed.
"""

from __future__ import annotations

from pyspark import cloudpickle

import prospecta

_done = False


def ship_package() -> None:
    global _done
    if not _done:
        cloudpickle.register_pickle_by_value(prospecta)
        _done = True
