"""Row-level validation that splits data into accepted and rejected rows."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull

from termhouse.functions.columns import all_of, first_match

# Maps each rejection reason to the condition a valid row must satisfy, in evaluation order.
# A condition may evaluate to null only for rows that fail another rule.
ValidationRules = Mapping[str, Column]


def require_not_null(columns: Iterable[str]) -> dict[str, Column]:
    """Build a not-null validation rule for each column."""
    return {f"missing {column}": isnotnull(column) for column in columns}


def first_failure_reason(rules: ValidationRules) -> Column:
    """Return the reason for the first rule a row fails, or null if it passes all of them."""
    return first_match((~condition, reason) for reason, condition in rules.items())


def accepted(df: DataFrame, rules: ValidationRules) -> DataFrame:
    """Return the rows that pass every rule. The filter supports predicate pushdown."""
    return df.filter(all_of(rules.values()))


def rejected(df: DataFrame, rules: ValidationRules) -> DataFrame:
    """Return the rows that fail any rule, with the rejection ``reason``."""
    invalid_df = df.filter(~all_of(rules.values()))
    return invalid_df.withColumn("reason", first_failure_reason(rules))
