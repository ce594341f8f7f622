"""Validate not-null, unique and foreign key constraints on a batch before it is written."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, explode, expr, lit, when

from pinfold.functions.geo import nan_to_null
from pinfold.operators.keyed import prefilter_by_keys
from pinfold.operators.registry import with_registered_flag
from pinfold.schemas import DOUBLE, TableSpec

UNIQUE, FOREIGN_KEY = "unique", "foreign_key"


def not_null_violations(spec: TableSpec) -> Column:
    """Return an array with ``not_null:<column>`` for each required value that is null or NaN."""

    def check_not_null(name: str) -> Column:
        value = nan_to_null(name) if spec.types[name] == DOUBLE else col(name)
        return when(value.isNull(), f"not_null:{name}")

    return array_compact(array(*map(check_not_null, spec.required)))


def is_incomplete(spec: TableSpec) -> Column:
    """Return whether a row has null or NaN in a required column."""
    nan_checks = [
        f"isnan({name})" for name in spec.required if spec.types[name] == DOUBLE
    ]
    return expr(
        " OR ".join([*(f"{name} IS NULL" for name in spec.required), *nan_checks])
    )


def find_missing_values(batch: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the ``seq`` and ``rule`` of each missing required value."""
    rule = explode(not_null_violations(spec)).alias("rule")
    return batch.where(is_incomplete(spec)).select("seq", rule)


def find_duplicate_keys(
    batch: DataFrame, target: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the ``seq`` of each row whose key exists in the target or earlier in the batch."""
    keyed = batch.dropna(subset=spec.key)
    new_keys = (
        keyed.groupBy(*spec.key)
        .agg(F.min("seq").alias("seq"))
        .join(target, spec.key, "anti")
    )
    return keyed.join(new_keys, "seq", "left_anti").select(
        "seq", lit(UNIQUE).alias("rule")
    )


def find_unregistered_archives(staged: DataFrame, archives: DataFrame) -> DataFrame:
    """Return the ``seq`` of each row that references an archive missing from the registry."""
    flagged = with_registered_flag(
        staged.where(col("archive_id").isNotNull()), archives
    )
    return flagged.where(~col("registered")).select(
        "seq", lit(FOREIGN_KEY).alias("rule")
    )


def find_violations(
    batch: DataFrame,
    target: DataFrame,
    spec: TableSpec,
    archives: DataFrame | None = None,
) -> DataFrame:
    """Return the distinct violations (``seq``, ``rule``) of appending the batch to the target.

    Pass ``archives`` if the key includes an ``archive_id``, which must then be registered.
    """
    violations = find_missing_values(batch, spec)
    if archives is not None:
        violations = violations.unionByName(find_unregistered_archives(batch, archives))
        target = prefilter_by_keys(target, batch, ["archive_id"])
    return violations.unionByName(find_duplicate_keys(batch, target, spec)).distinct()
