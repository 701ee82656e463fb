"""Maintain lifetime totals incrementally by merging each month's sessions instead of reloading the full history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playledger.functions.clock import format_month
from playledger.functions.numbers import try_cast_long, truncating_div, to_wide_decimal
from playledger.rules import BASE_LEVEL
from playledger.runtime import materialize
from playledger.schemas import LONG, TEXT, WIDE_DECIMAL, columns
from playledger.sources.keyed import KeyedTable

_SUM_COLUMNS = ("session_count", "total_seconds", "total_kills", "total_levels")
_METRIC_TYPES = {**dict.fromkeys(_SUM_COLUMNS, WIDE_DECIMAL), "longest_seconds": LONG}
_MONTH_KEY = ["character_name", "month"]

LIFETIME_TOTALS_SCHEMA = columns(
    character_name=TEXT,
    first_month=TEXT,
    last_month=TEXT,
    **dict.fromkeys(_METRIC_TYPES, LONG),
)
CONTRIBUTION_SCHEMA = columns(character_name=TEXT, month=TEXT, **_METRIC_TYPES)


def open_totals_table(spark: SparkSession, location: str) -> KeyedTable:
    """Open the lifetime totals table, keyed by character."""
    return KeyedTable(
        spark, f"{location}/totals", LIFETIME_TOTALS_SCHEMA, ["character_name"]
    )


def open_contributions_table(spark: SparkSession, location: str) -> KeyedTable:
    """Open the table of monthly contributions to the lifetime totals, keyed by character and month."""
    return KeyedTable(spark, f"{location}/months", CONTRIBUTION_SCHEMA, _MONTH_KEY)


def aggregate_monthly_totals(sessions_df: DataFrame) -> DataFrame:
    """Aggregate played sessions by character and ``month``."""
    measures = (
        F.lit(1),
        F.col("session_duration"),
        F.col("kills"),
        F.col("levels_gained"),
    )
    return sessions_df.groupBy(
        "character_name", format_month(F.col("started_at")).alias("month")
    ).agg(
        *(
            F.sum(to_wide_decimal(F.coalesce(measure, F.lit(0)))).alias(name)
            for name, measure in zip(_SUM_COLUMNS, measures, strict=True)
        ),
        F.max("session_duration").alias("longest_seconds"),
    )


def merge_monthly_totals(sessions_df: DataFrame, location: str) -> DataFrame:
    """Merge new or changed months, oldest first, and return each character's running totals by month.

    Each input month overwrites its previous contribution, so the input must include all of that month's sessions to
    date. Other months are unchanged.
    """
    spark = sessions_df.sparkSession
    totals = open_totals_table(spark, location)
    contributions = open_contributions_table(spark, location)
    incoming_df = materialize(aggregate_monthly_totals(sessions_df))
    existing_df = contributions.read(matching=incoming_df.select("month").distinct())
    old_df, new_df = (
        df.select(*_MONTH_KEY, F.struct(*_METRIC_TYPES).alias(side))
        for side, df in (("old", existing_df), ("new", incoming_df))
    )
    changes_df = materialize(
        old_df.join(new_df, _MONTH_KEY, "full").filter(
            ~F.col("old").eqNullSafe(F.col("new"))
        ),
        "month",
    )
    months = sorted(
        month for (month,) in changes_df.select("month").distinct().collect()
    )
    for batch_number, month in enumerate(months, len(totals.applied_batches()) + 1):
        _merge_month(
            totals,
            contributions,
            f"{month} (batch {batch_number})",
            changes_df.filter(F.col("month") == month),
        )
    return _compute_running_totals(contributions.read())


def _merge_month(
    totals: KeyedTable, contributions: KeyedTable, batch_id: str, changes_df: DataFrame
) -> None:
    """Merge one month's changes into the totals and contributions tables.

    Totals are merged first so that, if the job fails between the two merges, the next run still detects the month as
    changed and merges it again.
    """
    upserts_df = changes_df.filter(F.isnotnull("new")).select(*_MONTH_KEY, "new.*")
    deletes_df = changes_df.filter(F.isnull("new"))
    other_months_df = contributions.read(
        matching=changes_df.select("character_name")
    ).join(changes_df, _MONTH_KEY, "anti")
    updated_totals_df = (
        other_months_df.unionByName(upserts_df)
        .groupBy("character_name")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            *(try_cast_long(F.sum(name)).alias(name) for name in _SUM_COLUMNS),
            F.max("longest_seconds").alias("longest_seconds"),
        )
    )
    totals.merge(
        batch_id,
        updated_totals_df,
        deletes=deletes_df.join(other_months_df, "character_name", "anti"),
    )
    contributions.merge(batch_id, upserts_df, deletes=deletes_df)


def _compute_running_totals(contributions_df: DataFrame) -> DataFrame:
    window = Window.partitionBy("character_name").orderBy("month")
    running_sums = {name: F.sum(name).over(window) for name in _SUM_COLUMNS}
    return contributions_df.select(
        "character_name",
        F.col("month").cast("date").alias("batch_month"),
        F.when(F.row_number().over(window) == 1, "insert")
        .otherwise("update")
        .alias("change_kind"),
        *(
            try_cast_long(running_sums[name]).alias(name)
            for name in ("session_count", "total_seconds", "total_kills")
        ),
        F.max("longest_seconds").over(window).alias("longest_seconds"),
        truncating_div(
            running_sums["total_seconds"], running_sums["session_count"]
        ).alias("avg_seconds"),
        try_cast_long(running_sums["total_levels"] + BASE_LEVEL).alias(
            "character_level"
        ),
    )
