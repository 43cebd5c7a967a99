"""Helpers to avoid re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(column: Column | str) -> Column:
    """Evaluate ``column`` once per row, however many downstream filters and columns reference it.

    Spark inlines ordinary expressions into each filter that uses them, but never inlines generators.
    """
    return explode(array(column))
