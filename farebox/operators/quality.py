"""Data-quality checks.

Every check returns rows of ``(check, column, failures, status)`` where
``status`` is ``'pass'`` when ``failures`` is 0.  Row-level checks on one
table share a single aggregation pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.columns import boundary_diff
from farebox.operators.lookups import bounded_broadcast

CHECK_COLUMNS = ["check", "column", "failures", "status"]


def status(failures: Column) -> Column:
    return F.when(failures == 0, F.lit("pass")).otherwise(F.lit("fail"))


def rows_from_counts(agg: DataFrame, specs: Sequence[tuple[str, str | None, str]]) -> DataFrame:
    """Turn one aggregated row into one row per (check, column).

    ``specs`` holds ``(check, column, alias of the count in agg)``.
    """
    structs = [
        F.struct(F.lit(check).alias("check"), F.lit(column).cast("string").alias("column"),
                 F.col(alias).cast("long").alias("failures"))
        for check, column, alias in specs
    ]
    out = agg.select(F.explode(F.array(*structs)).alias("r")).select("r.*")
    return out.withColumn("status", status(F.col("failures")))


def not_null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """NULL rows per column; one pass over ``df``."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_nn{i}") for i, c in enumerate(columns)])
    return rows_from_counts(agg, [("not_null", c, f"_nn{i}") for i, c in enumerate(columns)])


def column_checks(df: DataFrame, not_null: Sequence[str] = (), accepted: dict | None = None) -> DataFrame:
    """Not-null and accepted-values checks of one table in a single aggregation."""
    accepted = accepted or {}
    aggs = [F.count_if(F.col(c).isNull()).alias(f"_nn{i}") for i, c in enumerate(not_null)]
    aggs += [F.count_distinct(F.when(~F.col(c).isin(list(v)), F.col(c))).alias(f"_av{i}")
             for i, (c, v) in enumerate(accepted.items())]
    specs = [("not_null", c, f"_nn{i}") for i, c in enumerate(not_null)]
    specs += [("accepted_values", c, f"_av{i}") for i, c in enumerate(accepted)]
    return rows_from_counts(df.agg(*aggs), specs)


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return not_null_counts(df, columns)


def check_unique(df: DataFrame, column: str, check: str = "unique") -> DataFrame:
    """Distinct non-NULL values occurring in more than one row."""
    dup = df.where(F.col(column).isNotNull()).groupBy(column).count().where(F.col("count") > 1)
    agg = dup.agg(F.count(F.lit(1)).alias("_f"))
    return rows_from_counts(agg, [(check, column, "_f")])


def check_unique_combination(df: DataFrame, columns: Sequence[str],
                             check: str = "unique_combination") -> DataFrame:
    """Key combinations (NULL a value) that occur in more than one row."""
    dup = df.groupBy(*columns).count().where(F.col("count") > 1)
    agg = dup.agg(F.count(F.lit(1)).alias("_f"))
    return rows_from_counts(agg, [(check, ",".join(columns), "_f")])


def check_accepted_values(df: DataFrame, column: str, values: Sequence, check: str = "accepted_values") -> DataFrame:
    """Distinct non-NULL values outside ``values``; NULL passes."""
    c = F.col(column)
    agg = df.agg(F.count_distinct(F.when(~c.isin(list(values)), c)).alias("_f"))
    return rows_from_counts(agg, [(check, column, "_f")])


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field: str,
                       check: str = "relationships") -> DataFrame:
    """Child rows with a non-NULL ``column`` that no parent row has in ``field``."""
    keys = bounded_broadcast(parent.select(F.col(field).alias("_pk")).distinct())
    orphans = child.where(F.col(column).isNotNull()).join(keys, F.col(column) == F.col("_pk"), "left_anti")
    agg = orphans.agg(F.count(F.lit(1)).alias("_f"))
    return rows_from_counts(agg, [(check, column, "_f")])


def relationship_counts(child: DataFrame, columns: Sequence[str], parent: DataFrame, field: str,
                        check: str = "relationships") -> DataFrame:
    """:func:`check_relationship` for several columns of one child in one pass.

    The parent keys are broadcast (after a size check) and left-joined once
    per column; one aggregation counts the orphans of every column.
    """
    keys = bounded_broadcast(parent.select(F.col(field).alias("_pk")).distinct())
    df = child.select(*[F.col(c).alias(f"_c{i}") for i, c in enumerate(columns)])
    for i in range(len(columns)):
        k = keys.select(F.col("_pk").alias(f"_k{i}"))
        df = df.join(k, F.col(f"_c{i}") == F.col(f"_k{i}"), "left")
    agg = df.agg(*[F.count_if(F.col(f"_c{i}").isNotNull() & F.col(f"_k{i}").isNull()).alias(f"_f{i}")
                   for i in range(len(columns))])
    return rows_from_counts(agg, [(check, c, f"_f{i}") for i, c in enumerate(columns)])


def check_non_negative(df: DataFrame, columns: Sequence[str], check: str = "non_negative") -> DataFrame:
    """Rows below zero per column; NULL passes."""
    agg = df.agg(*[F.count_if(F.col(c) < 0).alias(f"_neg{i}") for i, c in enumerate(columns)])
    return rows_from_counts(agg, [(check, c, f"_neg{i}") for i, c in enumerate(columns)])


def any_negative(columns: Sequence[str]) -> Column:
    """True when at least one non-NULL value among ``columns`` is below 0."""
    cols = [F.col(c) for c in columns]
    return (F.least(*cols) if len(cols) > 1 else cols[0]) < 0


def trip_check_counts(df: DataFrame, pickup: str, dropoff: str, amounts: Sequence[str],
                      not_null: Sequence[str] = (), max_hours: int = 24) -> DataFrame:
    """The row-level checks of a trip table, computed in one aggregation.

    ``not_null`` per column, ``not_empty`` (1 when the table has no rows),
    ``dropoff_after_pickup`` (drop-off not strictly after pickup; an empty
    table fails with 1), ``trip_duration`` (more than ``max_hours`` hour
    boundaries crossed) and ``non_negative_amounts`` (any amount below 0).
    """
    n = F.count(F.lit(1))
    aggs = [F.count_if(F.col(c).isNull()).alias(f"_nn{i}") for i, c in enumerate(not_null)]
    aggs += [
        F.when(n == 0, F.lit(1)).otherwise(F.lit(0)).alias("_empty"),
        F.when(n == 0, F.lit(1)).otherwise(F.count_if(~(F.col(dropoff) > F.col(pickup)))).alias("_order"),
        F.count_if(boundary_diff("HOUR", pickup, dropoff) > max_hours).alias("_dur"),
        F.count_if(any_negative(amounts)).alias("_neg"),
    ]
    specs = [("not_null", c, f"_nn{i}") for i, c in enumerate(not_null)]
    specs += [
        ("not_empty", None, "_empty"),
        ("dropoff_after_pickup", None, "_order"),
        ("trip_duration", None, "_dur"),
        ("non_negative_amounts", None, "_neg"),
    ]
    return rows_from_counts(df.agg(*aggs), specs)


def assert_checks_pass(checks: DataFrame, what: str) -> None:
    """Raise when any check row failed (collects only the failing rows)."""
    failed = checks.where(F.col("status") != "pass").collect()
    if failed:
        detail = ", ".join(f"{r['check']}({r['column']})={r['failures']}" for r in failed)
        raise DataQualityError(f"{what}: failing checks: {detail}")


class DataQualityError(RuntimeError):
    """A data test failed, so dependent tables must not be written."""


class ContractError(DataQualityError):
    """A frame does not match a declared table layout."""


def _type_name(t: T.DataType) -> str:
    # SQL spelling of a type: STRING, INT, BIGINT, DECIMAL(18,3), TIMESTAMP_NTZ.
    return t.simpleString().upper()


def contract_rows(spark: SparkSession, df: DataFrame, declared: T.StructType) -> DataFrame:
    """Compare a frame's columns with a declared layout, names without case.

    One row per declared or actual name with both types; a missing or
    undeclared column, or a type mismatch, fails.
    """
    want = {f.name.lower(): (f.name, _type_name(f.dataType)) for f in declared.fields}
    have = {f.name.lower(): (f.name, _type_name(f.dataType)) for f in df.schema.fields}
    rows = []
    for key in list(want) + [k for k in have if k not in want]:
        name = want.get(key, have.get(key))[0]
        d = want.get(key, (None, None))[1]
        a = have.get(key, (None, None))[1]
        rows.append((name, d, a, "pass" if d is not None and d == a else "fail"))
    schema = "column string, declared_type string, actual_type string, status string"
    return spark.createDataFrame(rows, schema)


def assert_contract(df: DataFrame, declared: T.StructType, what: str = "table") -> None:
    """Raise :class:`ContractError` unless ``df`` has exactly the declared names and types."""
    want = {f.name.lower(): _type_name(f.dataType) for f in declared.fields}
    have = {f.name.lower(): _type_name(f.dataType) for f in df.schema.fields}
    if want != have:
        missing = sorted(set(want) - set(have))
        extra = sorted(set(have) - set(want))
        wrong = sorted(k for k in set(want) & set(have) if want[k] != have[k])
        raise ContractError(f"{what} breaks its contract: missing={missing} extra={extra} wrong_type={wrong}")
