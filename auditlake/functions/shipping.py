"""Make Python code that runs inside Spark tasks self-contained.

Functions handed to ``pandas_udf``, ``mapInPandas`` or ``applyInPandas`` are
pickled and sent to executors.  Registering their module for pickling *by
value* ships the code itself, so executors need only PySpark, NumPy and
pandas installed -- not this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
