"""Conversion of free-text categories into tag arrays."""

import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwright.functions.basics import array_literal
from reelwright.functions.text import replace_in_order


def normalize_tags(
    text: Column, rules: Iterable[tuple[str, str]], null_default: str
) -> Column:
    """Lowercase free text and apply replacement rules to produce comma-separated tags."""
    return replace_in_order(F.coalesce(F.lower(text), F.lit(null_default)), rules)


def split_tags(normalized_tags: Column) -> Column:
    """Split on commas, keeping empty and duplicate tags."""
    return F.split(normalized_tags, ",")


def exclude_tags(tags: Column, excluded_tags: Iterable[str]) -> Column:
    """Return the distinct tags not in ``excluded_tags``, in order of first appearance."""
    return F.array_except(tags, array_literal(excluded_tags))


def filter_tags(tags: Column, allowed_tags: Iterable[str]) -> Column:
    """Return the distinct tags that are in ``allowed_tags``, in order of first appearance."""
    return F.array_intersect(tags, array_literal(allowed_tags))


def indicator_names(tags: Iterable[str], prefix: str) -> list[str]:
    """Return a sanitized, unique column name per tag: ``sci-fi`` becomes ``<prefix>_sci_fi``.

    Colliding names get a numeric suffix after a double underscore, which never occurs in a base name.
    """
    name_counts = Counter()
    names = []
    for tag in tags:
        name = "_".join([prefix, *(re.findall("[a-z0-9]+", tag.lower()) or ["tag"])])
        name_counts[name] += 1
        names.append(name if name_counts[name] == 1 else f"{name}__{name_counts[name]}")
    return names
