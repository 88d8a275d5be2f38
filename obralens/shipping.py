"""Ship the library's Python task code to executors by value.

Pandas UDFs and ``mapInPandas`` functions run in executor Python workers.
Registering their modules with cloudpickle's by-value mode sends the code
with each task, so executors need only PySpark, pandas and numpy installed,
not this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle the named (already imported) module's functions by value."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
