"""Small building blocks for other expressions."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Iterable, element_type: str = "string") -> Column:
    """Build an array literal, sending the values to the JVM in one call regardless of length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def map_literal(entries: Mapping, key_type: str, value_type: str) -> Column:
    """Build a map literal, preserving entry order."""
    return F.map_from_arrays(
        array_literal(entries, key_type), array_literal(entries.values(), value_type)
    )


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` to block predicate pushdown, so downstream filters don't recompute it.

    Catalyst pushes a filter below a projection by inlining the projected expression, but
    never below a generator. Use this for expensive expressions such as JSON parsing.
    """
    return F.explode(F.array(value))


def record(**fields: Column | str | int | float) -> Column:
    """Build a struct from named fields. Plain Python values become literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Explode each input row into one row per struct, with the struct fields as columns."""
    return F.inline(F.array(*structs))
