"""Registry of built-in queries by name: the public functions of each package's `queries` module.

Each query takes a SparkSession and a data directory, and returns a DataFrame.
"""

import inspect
from importlib import import_module

_PACKAGES = "plans reports ingest analytics matching streaming sketches models".split()

QUERIES = {
    name: function
    for module in (
        import_module(f"carelake.{package}.queries") for package in _PACKAGES
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
