"""Compare report metrics before and after a rule change."""

from pyspark.sql import DataFrame

from playledger.functions.numbers import total
from playledger.sources.tables import Tables, union_tables

# Maps each metric to its source report and the SQL expression summed over that report's rows.
_METRICS = {
    "sessions": ("session_report", "1"),
    "gold_earned": ("totals_report", "total_gold_earned"),
    "herbs": ("totals_report", "total_herb_gathered"),
    "casts": ("spell_report", "total_spell_count"),
    "zone_seconds": ("zone_report", "zone_duration_seconds"),
}


def compare_reports(old: Tables, new: Tables) -> DataFrame:
    """Return ``old_`` and ``new_`` metrics for every character in either set of reports, with 0 for missing values."""
    metric_tables = {
        f"{version} {report}": df.selectExpr(
            "character_name",
            *(
                f"{expr} AS {version}_{metric}"
                for metric, (source, expr) in _METRICS.items()
                if source == report
            ),
        )
        for version, reports in (("old", old), ("new", new))
        for report, df in reports.items()
    }
    metric_cols = [
        f"{version}_{metric}" for metric in _METRICS for version in ("old", "new")
    ]
    return (
        union_tables(metric_tables, "part")
        .groupBy("character_name")
        .agg(*(total(name).alias(name) for name in metric_cols))
    )
