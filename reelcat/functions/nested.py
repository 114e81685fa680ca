"""Expressions over the nested cast and crew lists.

They run inside whole-stage code generation as higher-order functions; no
Python touches the rows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_to_null(arr: Column) -> Column:
    """An empty or missing list becomes null; other lists are kept as they are."""
    return F.when(F.size(arr) > 0, arr)


def trim_cast(cast: Column) -> Column:
    """Keep ``known_for_department`` and ``original_name`` of each cast member.

    Order and repeats are preserved; an empty or null list gives null.
    """
    return empty_to_null(
        F.transform(
            cast,
            lambda m: F.struct(
                m["known_for_department"].alias("known_for_department"),
                m["original_name"].alias("original_name"),
            ),
        )
    )


def trim_crew(crew: Column) -> Column:
    """Keep ``job`` and ``original_name`` of each crew member; empty gives null."""
    return empty_to_null(
        F.transform(
            crew,
            lambda m: F.struct(
                m["job"].alias("job"),
                m["original_name"].alias("original_name"),
            ),
        )
    )


def list_size(arr: Column) -> Column:
    """Number of elements, 0 for an empty or null list."""
    return F.coalesce(F.size(arr), F.lit(0))


def sorted_distinct(arr: Column) -> Column:
    """Distinct elements sorted ascending (strings by code point), nulls removed."""
    return F.array_sort(F.array_distinct(F.filter(arr, lambda x: x.isNotNull())))
