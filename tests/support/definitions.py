"""Look up a query's SQL definition in its sibling `_sql` module."""

from importlib import import_module
from importlib.util import find_spec

from peerlake.plans.catalog import QUERIES


def definition_of(name):
    module_name = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )
