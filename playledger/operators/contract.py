"""The data contract that a flattened play must satisfy before it is stored."""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    concat_ws,
    count,
    isnull,
    sort_array,
    when,
    zeroifnull,
)

from playledger import schemas
from playledger.functions.times import parse_play_time
from playledger.operators.joins import join_balanced

# The service's timestamp format. A separate rule checks that the value parses to a valid timestamp.
TIMESTAMP_PATTERN = r"\A\d{4}-\d{2}-\d{2}T[^\n]*Z\z"

REQUIRED_COLUMNS = schemas.build_schema(
    schemas.PLAY, batch_id=schemas.LONG, listener_id=schemas.LONG
)


class ContractError(ValueError):
    """Raised when plays do not match the required schema, or strict validation rejects any."""


class Rule(NamedTuple):
    """A validation rule for one column. The SQL predicate ``broken`` is true for invalid rows."""

    column: str
    name: str
    broken: str


_TIMESTAMP_FORMAT_CHECK = f"played_at RLIKE r'{TIMESTAMP_PATTERN}'"

# A value violates at most one rule. Empty names and ids are valid.
RULES = (
    *(Rule(column, "not_null", f"{column} IS NULL") for column in schemas.PLAY.names),
    Rule("played_at", "timestamp_format", f"NOT {_TIMESTAMP_FORMAT_CHECK}"),
    Rule(
        "played_at",
        "timestamp_readable",
        f"played_ts IS NULL AND {_TIMESTAMP_FORMAT_CHECK}",
    ),
    Rule("duration_ms", "positive_duration", "duration_ms <= 0"),
)


def build_violation_flags(play: Column | None = None) -> dict[str, Column]:
    """Map each field of a play to a non-null flag that is true if it violates any rule.

    Fields are read from top-level columns, or from a ``play`` struct that includes ``played_ts``.
    """
    get_field = col if play is None else play.getField
    played_ts = (
        parse_play_time(get_field("played_at"))
        if play is None
        else get_field("played_ts")
    )
    return {
        "played_at": isnull(played_ts),
        **{
            name: isnull(get_field(name))
            for name in ("track_id", "track_name", "artist_name")
        },
        "duration_ms": zeroifnull(get_field("duration_ms")) <= 0,
    }


def is_valid(play: Column | None = None) -> Column:
    """Return a non-null predicate that is true if a play satisfies every rule."""
    return ~reduce(or_, build_violation_flags(play).values())


def check_schema(staged: DataFrame) -> None:
    """Raise ``ContractError`` if a required column is missing or has the wrong type."""
    actual_types = dict(staged.dtypes)
    errors = [
        f"{column.name} must be {column.dataType.simpleString()} "
        f"but is {actual_types.get(column.name, 'missing')}"
        for column in REQUIRED_COLUMNS
        if actual_types.get(column.name) != column.dataType.simpleString()
    ]
    if errors:
        raise ContractError("; ".join(errors))


def find_violations(
    plays: DataFrame, keep_cols: Sequence[str], rule_name: str | None = None
) -> DataFrame:
    """Return one row per play and violated rule.

    Rows contain ``keep_cols``, ``column_name``, ``rule`` and ``value``. If ``rule_name`` is given,
    only rules with that name are checked.
    """
    violation_exprs = [f"""CASE WHEN {rule.broken} THEN struct(
            '{rule.column}' AS column_name, '{rule.name}' AS rule, string({rule.column}) AS value
        ) END""" for rule in RULES if rule_name in (None, rule.name)]
    if not violation_exprs:
        raise ValueError(f"Unknown rule: {rule_name}")
    parsed = plays.withColumn("played_ts", parse_play_time(col("played_at")))
    return parsed.selectExpr(
        *keep_cols, f"inline(array_compact(array({', '.join(violation_exprs)})))"
    )


def summarize_rejected_batches(staged: DataFrame) -> DataFrame:
    """Return the ``violations`` count and ``broken_rules`` of each batch with an invalid play."""
    rule = concat_ws(":", "column_name", "rule")
    return (
        find_violations(staged, ["batch_id"])
        .groupBy("batch_id")
        .agg(
            count("*").alias("violations"),
            sort_array(collect_set(rule)).alias("broken_rules"),
        )
    )


def get_accepted_rows(staged: DataFrame) -> DataFrame:
    """Return the unchanged rows of batches in which every play is valid."""
    return _join_rejected_batch_ids(staged, "left_anti")


def get_rejected_rows(staged: DataFrame) -> DataFrame:
    """Return all rows of rejected batches, adding ``faulty_columns`` (empty for valid rows)."""
    invalid_cols = array(
        *(when(flag, name) for name, flag in build_violation_flags().items())
    )
    rejected = _join_rejected_batch_ids(staged, "left_semi")
    return rejected.withColumn("faulty_columns", array_compact(invalid_cols))


def _join_rejected_batch_ids(staged: DataFrame, how: str) -> DataFrame:
    check_schema(staged)
    rejected_ids = staged.where(~is_valid()).select("batch_id").distinct()
    return join_balanced(staged, rejected_ids, "batch_id", how).select(*staged.columns)
