"""General-purpose column helpers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_remove, explode, when


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream filters don't re-evaluate it.

    Predicate pushdown inlines a column's expression into every filter that references it. Generator
    output is not inlined, and exploding a single-element array yields exactly one row.
    """
    return explode(array(expr))


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    names = [
        when(condition, name).otherwise("") for name, condition in conditions.items()
    ]
    return array_remove(array(*names), "")


def exact_sum(col_name: str) -> Column:
    """Sum a bigint column as a decimal to avoid overflow.

    Splitting the bits into three parts and summing each as a bigint is much faster per row than a decimal sum.
    """
    low = f"{col_name} & {2**21 - 1}"
    middle = f"({col_name} >> 21) & {2**21 - 1}"
    high = f"{col_name} >> 42"
    return F.expr(f"sum({high}) * {2**42}BD + sum({middle}) * {2**21}BD + sum({low})")
