"""Schema validation, column helpers, and unions of DataFrames with different schemas."""

import re
from collections.abc import Collection, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, lit

from sirena.functions.expressions import named, quoted

# Matches the names that readers generate for columns with a blank header.
_UNNAMED_COLUMN_PATTERN = re.compile(r"(?i)(unnamed(: |_)|_c)\d+")


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""

    def __init__(self, table_name: str, missing: Sequence[str]):
        super().__init__(
            f"{table_name} lacks the required columns: {', '.join(missing)}"
        )
        self.missing = list(missing)


def require_columns(
    df: DataFrame, required: Iterable[str], table_name: str
) -> DataFrame:
    """Return ``df``, or raise ``MissingColumnsError`` listing all missing columns. Case-insensitive, as in Spark."""
    existing = {column.lower() for column in df.columns}
    missing = [column for column in required if column.lower() not in existing]
    if missing:
        raise MissingColumnsError(table_name, missing)
    return df


def add_missing_string_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add any of ``columns`` missing from ``df`` as null string columns."""
    existing = {column.lower() for column in df.columns}
    missing = {
        column: lit(None).cast("string")
        for column in columns
        if column.lower() not in existing
    }
    return df.withColumns(missing) if missing else df


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``df``."""
    existing = {column.lower() for column in df.columns}
    while name.lower() in existing:
        name = f"_{name}"
    return name


def with_pushdown_barrier(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Block predicate pushdown on ``columns`` so that downstream filters and joins reuse their computed values.

    Spark pushes a filter below the projections it depends on, inlining their expressions at every column
    reference, which re-evaluates expensive columns. Filters on a generator's output are not pushed below it.
    """
    other_columns = [quoted(column) for column in df.columns if column not in columns]
    generated = df.selectExpr(
        *other_columns, f"inline(array(struct({', '.join(map(quoted, columns))})))"
    )
    return generated.selectExpr(*map(quoted, df.columns))


def drop_unnamed_columns(df: DataFrame) -> DataFrame:
    """Drop the columns that had a blank header in the source file."""
    return df.drop(*filter(_UNNAMED_COLUMN_PATTERN.fullmatch, df.columns))


def drop_columns_with_nulls(df: DataFrame) -> DataFrame:
    """Drop every column that contains a null."""
    null_counts = df.agg(
        *(count_if(named(column).isNull()) for column in df.columns)
    ).first()
    return df.select(
        [named(column) for column, count in zip(df.columns, null_counts) if count == 0]
    )


def _cast_conflicts_to_string(dfs: Sequence[DataFrame]) -> list[DataFrame]:
    """Cast a column to string in every DataFrame if it is a string in any of them.

    Otherwise Spark would coerce strings to numbers in a union, and fail on values like ``000nan``.
    """
    string_columns = {
        name for df in dfs for name, dtype in df.dtypes if dtype == "string"
    }
    return [
        df.withColumns(
            {c: named(c).cast("string") for c in df.columns if c in string_columns}
        )
        for df in dfs
    ]


def union_all_columns(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        _cast_conflicts_to_string(dfs),
    )


def union_common_columns(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames on the columns they all share, regardless of column order."""
    common_columns = [
        column for column in dfs[0].columns if all(column in df.columns for df in dfs)
    ]
    return union_all_columns(
        [df.select([named(column) for column in common_columns]) for df in dfs]
    )
