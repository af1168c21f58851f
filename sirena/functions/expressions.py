"""Helpers for building large column expressions."""

import json
from collections.abc import Callable, Iterable
from functools import wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, from_json, lit, transform


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(column: str) -> str:
    """Quote a column name so Spark treats it literally, even if it contains dots or backticks."""
    return "`" + column.replace("`", "``") + "`"


def named(column: str) -> Column:
    """Reference a column by its literal name, escaping special characters."""
    return col(quoted(column))


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a string array literal of any size, sent to the JVM as a single JSON string."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once per row even if ``body`` uses it per array element."""
    return transform(array(value), lambda x: body(x))[0]


def built_once(function: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize an expression builder by column names, since each expression node costs a JVM call to build."""
    cache: dict[tuple, Column] = {}

    @wraps(function)
    def wrapper(*columns: Column | str) -> Column:
        if not all(isinstance(column, str) for column in columns):
            return function(*columns)
        key = (SparkContext._active_spark_context, *columns)
        if key not in cache:
            cache[key] = function(*columns)
        return cache[key]

    return wrapper


def isolate_codegen(expression: Column) -> Column:
    """Return an equivalent expression that Spark compiles into a separate generated method.

    Whole-stage codegen emits one method per stage, and the JVM does not JIT-compile methods over 8,000
    bytes. Cleaning all fields exceeds that limit and would run at about 60% of its speed. Repeating the
    expression triggers subexpression elimination, which moves it to its own method and evaluates it once.
    """
    return coalesce(expression, expression)
