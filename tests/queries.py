"""Built-in queries and the reference SQL from their companion ``_sql`` modules."""

from importlib import import_module
from importlib.util import find_spec

from termtally.plans.catalog import all_queries

QUERIES = all_queries()


def _get_reference_sql(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


SQL = {name: sql for name in QUERIES if (sql := _get_reference_sql(name))}
