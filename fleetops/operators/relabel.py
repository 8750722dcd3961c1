"""Target relabelling rules (keep, labelmap, replace) as column expressions.

A target's labels are a list of (name, value) entries in arbitrary order; a
repeated name takes its last value.  Rules are applied per row with map
and higher-order functions, so a rule chain is a projection per rule.
Regular expressions match the whole text, as relabelling rules do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_match(regex: str) -> str:
    """A Java pattern that matches only the whole text."""
    return rf"\A(?:{regex})\z"


def label_map(labels: Column) -> Column:
    """map<name, value> of a label list; the last entry of a repeated name wins."""
    empty = F.create_map().cast("map<string,string>")
    return F.aggregate(
        labels, empty,
        lambda m, l: F.map_concat(F.map_filter(m, lambda k, v: k != l["name"]),
                                  F.create_map(l["name"], l["value"])))


def label(labels: Column, name: str) -> Column:
    """Value of the last label entry called ``name``; NULL when absent."""
    return F.try_element_at(F.filter(labels, lambda l: l["name"] == name), F.lit(-1))["value"]


def keep(labels: Column, source_labels: Sequence[str], regex: str, separator: str = ";") -> Column:
    """True when the source label values joined by ``separator`` match ``regex`` whole.

    A missing label contributes ''.
    """
    joined = F.concat_ws(separator, *[F.coalesce(label(labels, n), F.lit("")) for n in source_labels])
    return joined.rlike(full_match(regex))


def labelmap(labels_map: Column, regex: str) -> Column:
    """Copy each label whose whole name matches ``regex`` to the name in group 1.

    Originals stay; a copied label replaces an existing one of that name.
    """
    pattern = full_match(regex)
    mapped = F.transform_keys(F.map_filter(labels_map, lambda k, v: k.rlike(pattern)),
                              lambda k, v: F.regexp_extract(k, pattern, 1))
    kept = F.map_filter(labels_map, lambda k, v: ~F.array_contains(F.map_keys(mapped), k))
    return F.map_concat(kept, mapped)


def replace(value: Column, regex: str, replacement: str, fallback: Column) -> Column:
    """``replacement`` with ``$1`` set to the first group when ``value`` matches whole, else ``fallback``."""
    pattern = full_match(regex)
    group = F.regexp_extract(value, pattern, 1)
    parts = replacement.split("$1")
    text = F.concat(*[x for p in parts for x in (F.lit(p), group)][:-1]) if len(parts) > 1 else F.lit(replacement)
    return F.when(F.coalesce(value.rlike(pattern), F.lit(False)), text).otherwise(fallback)
