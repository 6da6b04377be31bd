"""Version history (SCD Type 2) of each series and month, with a validity interval per version.

``valid_from`` is the time a version's update was received, or null (unbounded) for the panel's initial rows. Of the
versions received so far, the one with the latest ``reported_at`` is current; ties go to the higher ``update_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import column
from shelfcast.operators.groups import POSITION, Grouping, Groups
from shelfcast.operators.updates import (
    as_initial_history,
    has_missing_key,
    latest_version_agg,
)
from shelfcast.settings import Roles

METADATA_COLUMNS = ("version", "update_id", "valid_from", "valid_to", "withdrawn")


def as_initial_versions(panel_df: DataFrame) -> DataFrame:
    """Convert panel rows to initial versions with an unbounded validity interval."""
    null_timestamp = F.lit(None).cast("timestamp")
    version_cols = {
        "version": F.lit(1),
        "valid_from": null_timestamp,
        "valid_to": null_timestamp,
    }
    return as_initial_history(panel_df).drop("status").withColumns(version_cols)


def get_measure_columns(versions_df: DataFrame, roles: Roles) -> list[str]:
    """Return the measure columns of a version table, excluding keys and metadata."""
    return versions_df.drop(*roles.cell, *METADATA_COLUMNS, "reported_at").columns


def as_versions(
    updates_df: DataFrame, measures: Sequence[str], roles: Roles
) -> DataFrame:
    """Convert updates with a complete key to versions. A withdrawal's measures are meaningless and set to null."""
    measure_cols = [
        F.when(~F.col("withdrawn"), column(name)).alias(name) for name in measures
    ]
    valid_from = F.col("received_at").alias("valid_from")
    valid_df = updates_df.where(~has_missing_key(roles))
    return valid_df.select(
        *roles.cell, "reported_at", "update_id", "withdrawn", valid_from, *measure_cols
    )


def sequence_versions(versions_df: DataFrame, roles: Roles) -> DataFrame:
    """Return the versions that were current at some point, with their ``version`` number and ``valid_to``.

    A dropped version can never become current, so the result can replace the full input in later runs.
    """
    latest = latest_version_agg(versions_df.drop("valid_from"), roles).alias("winner")
    latest_df = (
        versions_df.groupBy(*roles.cell, "valid_from")
        .agg(latest)
        .select(*roles.cell, "valid_from", "winner.*")
    )
    precedence = F.struct("reported_at", "update_id")

    def build_intervals(df: DataFrame, groups: Groups) -> DataFrame:
        df = groups.running_totals(df, ["valid_from"], {}, maxima={"_best": precedence})
        effective_df = groups.running_totals(
            df.where(precedence == F.col("_best")).drop("_best"), ["valid_from"], {}
        )
        intervals_df = groups.windowed(
            effective_df,
            ["valid_from"],
            lambda w: {"valid_to": F.lead("valid_from").over(w)},
            before=0,
            after=1,
        )
        return intervals_df.withColumn("version", F.col(POSITION).cast("int")).drop(
            POSITION
        )

    return Grouping.measure(versions_df, roles.cell).apply(latest_df, build_intervals)


def is_valid_at(as_of: Column) -> Column:
    """Return a predicate matching the version of each series and month that was current at ``as_of``."""
    start = F.col("valid_from")
    end = F.col("valid_to")
    return (start.isNull() | (start <= as_of)) & (end.isNull() | (as_of < end))
