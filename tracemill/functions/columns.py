"""Small helpers for building predicates and reshaping rows."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, col, expr, inline, struct


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def all_not_null(*column_names: str) -> Column:
    """Build a predicate that all columns are non-null. Unlike ``dropna``, it is pushed down to the Parquet scan."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in column_names))


def named(columns: Mapping[str, Column | str]) -> list[Column]:
    """Alias each column to its key in the mapping."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def explode_records(records: Iterable[Mapping[str, Column | str]]) -> Column:
    """Explode each input row into one row per record. All records must have the same fields."""
    return inline(array(*[struct(*named(record)) for record in records]))


def hash_columns(column_names: Iterable[str]) -> Column:
    """Compute a 64-bit hash of the columns. ``xxhash64`` skips nulls, so their positions are hashed as well."""
    return expr(
        "xxhash64({})".format(
            ", ".join(f"`{name}`, `{name}` IS NULL" for name in column_names)
        )
    )
