"""Column expressions that many jobs share: names, bins, repeatable orders and calendar values."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    from_json,
    isnan,
    lit,
    log,
    log1p,
    rint,
    row_number,
    schema_of_json,
    signum,
    substring_index,
    unix_seconds,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, FloatType

# The last digits of a distributed sum depend on the order of its terms, so they must not decide a rank.
COMPARISON_DECIMALS = 9

SECONDS_PER_DAY = 86_400


# Naming, checking and stacking


def column(name: str) -> Column:
    """The column with exactly this name, which may hold spaces, dots or dashes."""
    return col("`" + name.replace("`", "``") + "`")


def nan_as_null(table: DataFrame, name: str) -> Column:
    """A column in which null is the only form of a missing value."""
    if isinstance(table.schema[name].dataType, (FloatType, DoubleType)):
        return when(~isnan(column(name)), column(name))
    return column(name)


def numbers(table: DataFrame, names: Iterable[str]) -> dict[str, Column]:
    """The named columns as doubles, with NaN as null."""
    return {name: nan_as_null(table, name).cast("double") for name in names}


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key."""
    return [value.alias(name) for name, value in columns.items()]


def array_literal(values: Sequence[float | str]) -> Column:
    """Numbers or strings as one constant of the plan. ``lit`` would make a JVM call and an expression for each."""
    text = lit(json.dumps(list(values)))
    return from_json(text, schema_of_json(text))


def count_true(conditions: Iterable[Column]) -> Column:
    """How many of the conditions hold in a row; null does not hold."""
    return sum((when(condition, 1).otherwise(0) for condition in conditions), lit(0))


def require_columns(table: DataFrame, names: Iterable[str], what: str) -> None:
    """Raise before any job starts if a column is missing."""
    present = set(table.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise ValueError(f"{what} lacks the columns: {', '.join(missing)}")


def unpivot_features(
    table: DataFrame,
    columns: Iterable[str] | Mapping[str, Column],
    keep: Sequence[str | Column] = (),
) -> DataFrame:
    """Stack columns, or named expressions, into rows of ``keep``, ``feature`` and ``value``.

    One scan and one narrow aggregation then serve any number of columns. Missing values keep their row.
    """
    if not isinstance(columns, Mapping):
        columns = {name: nan_as_null(table, name) for name in columns}
    if not columns:
        nothing = lit(None)
        stacked = {"feature": nothing.cast("string"), "value": nothing.cast("bigint")}
        return table.select(*keep, *named(stacked)).where(lit(False))
    wide = table.select(*keep, *named(columns))
    kept = [column(name) for name in wide.columns[: len(keep)]]
    return wide.unpivot(kept, [column(name) for name in columns], "feature", "value")


# Scales, bands and bins


def log_scale(value: Column) -> Column:
    """``ln(1 + x)`` with negative amounts taken as 0. A missing value stays missing."""
    return log1p(when(value < 0, 0).otherwise(value))


def equal_width_bin(value: Column, start: Column, width: Column, bins: int) -> Column:
    """The last bin ``i`` whose lower end ``start + i * width`` the value reaches.

    This bisects the published bin ends. Dividing by the width would misplace values that lie on one.
    """

    def among(first: int, last: int) -> Column:
        if first == last:
            return lit(first)
        middle = (first + last + 1) // 2
        reached = value >= start + width * middle
        return when(reached, among(middle, last)).otherwise(among(first, middle - 1))

    return among(0, bins - 1)


def magnitude_bucket(value: Column, resolution: int = 128) -> Column:
    """A key shared by the values of one sign that agree to about one part in ``resolution``.

    Cells are intervals, need no knowledge of the data, and are bounded in number by the range of a double.
    """
    number = value.cast("double")
    # No double has a logarithm below -745, so the shifted magnitude is positive and the signs stay apart.
    return signum(number) * rint((log(F.abs(number)) + 746) * resolution)


# Orders that come out the same however the data is partitioned


def highest(metric: str | Column) -> Column:
    """Sort key: larger values first, undefined ones last, and near-equal ones tied."""
    return F.round(metric, COMPARISON_DECIMALS).desc_nulls_last()


def ascending_sort_key(metric: str | Column) -> Column:
    """Sort key: smaller values first, undefined ones last, and near-equal ones tied."""
    return F.round(metric, COMPARISON_DECIMALS).asc_nulls_last()


def rank_by(*order: str | Column, within: Sequence[str] = ()) -> Column:
    """Position from 1. Use it on summaries, or filter on it at once so that tasks keep only their best."""
    return row_number().over(Window.partitionBy(*within).orderBy(*order))


def shuffle_key(key: Column, seed: int, purpose: str) -> Column:
    """A pseudo-random 64-bit number that depends on nothing but the key, the seed and the purpose."""
    return xxhash64(lit(f"{purpose}:{seed}"), key)


# Calendar values that do not depend on the session's time zone


def utc_date(timestamp: str | Column) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: str | Column) -> Column:
    """Text such as ``2025-03``."""
    return substring_index(utc_date(timestamp).cast("string"), "-", 2)
