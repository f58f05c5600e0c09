"""Expressions for nesting rows into the arrays and JSON objects returned by the read service."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def collect_sorted_records(fields: Sequence[str], *sort_keys: Column) -> Column:
    """Aggregate a group into an array of structs, sorted ascending by ``sort_keys``.

    The entire group is collected into one value, so use this only for groups that form a single response.
    """
    return F.sort_array(
        F.collect_list(F.struct(*sort_keys, F.struct(*fields).alias("record")))
    )["record"]


def coalesce_to_empty_array(array_col: Column) -> Column:
    """Replace null with an empty array."""
    return F.coalesce(array_col, F.array())


def json_object(**fields: Column) -> Column:
    """Serialize the given fields as a JSON object, omitting null fields at any depth."""
    return F.to_json(
        F.struct(*[value.alias(name) for name, value in fields.items()]),
        {"ignoreNullFields": "true"},
    )
