"""Make Python code used inside Spark tasks travel with the task.

Functions run by ``mapInPandas`` or ``applyInPandas`` are pickled on the
driver.  Registering their modules for pickling by value means executors do
not need this package installed or on their path.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_modules(*names: str) -> None:
    for name in names:
        module = sys.modules.get(name)
        if module is not None:
            try:
                cloudpickle.register_pickle_by_value(module)
            except ValueError:
                pass
