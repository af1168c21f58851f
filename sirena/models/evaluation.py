"""Train/test split of incidents by year, and evaluation of predictions on the test set."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, try_divide

from sirena.functions.measures import total

FIRST_TEST_YEAR = 2025


def accuracy(
    test_counts: DataFrame, label_col: str, **prediction_cols: str
) -> dict[str, float | None]:
    """Return the test row count and the accuracy of each prediction column, keyed by its keyword argument name."""
    accuracy_exprs = [
        try_divide(total(where=col(column) == col(label_col)), total()).alias(name)
        for name, column in prediction_cols.items()
    ]
    return test_counts.agg(total().alias("test_rows"), *accuracy_exprs).first().asDict()
