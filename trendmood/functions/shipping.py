"""Serializes per-row helpers with their tasks, so executors don't need the package installed."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def register_pickle_by_value(*module_names: str) -> None:
    """Register modules so that their functions are pickled by value instead of by reference."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])
