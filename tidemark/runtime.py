"""Shipping task-side Python code to executors.

Functions run by ``mapInPandas``/``applyInPandas`` are pickled with the task. The
package is registered for pickling by value, so executors need not have it installed;
where it is installed this changes nothing but the task size.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    """Pickle the functions of ``module_name`` (and its submodules) by value."""
    module = sys.modules[module_name]
    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass
