"""Ship Python task code to executors without installing the package there.

Functions run inside ``mapInPandas`` are pickled by reference by default,
which needs the package importable on every executor.  Registering a module
here makes its functions travel with the task instead.
"""

from __future__ import annotations

from pyspark import cloudpickle


def ship_by_value(*modules) -> None:
    for module in modules:
        cloudpickle.register_pickle_by_value(module)
