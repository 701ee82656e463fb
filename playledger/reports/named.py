"""The reports as SQL table functions: ``SELECT * FROM zone_report('Ada')``, or ``zone_report()`` for all characters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.reports.dashboard import (
    REPORTS,
    build_report_views,
    get_reported_sessions,
)
from playledger.rules import DEFAULT_RULES, Rules
from playledger.sources.tables import Tables

_FUNCTION_DDL = """
CREATE OR REPLACE TEMPORARY FUNCTION {report}(wanted_character STRING DEFAULT NULL) RETURNS TABLE
RETURN SELECT * FROM {report} WHERE wanted_character IS NULL OR character_name = wanted_character
"""


def register_reports(
    spark: SparkSession, production: Tables, rules: Rules = DEFAULT_RULES
) -> None:
    """Register the production tables and reports as temporary views, plus a table function for each report."""
    for name, df in production.items():
        df.createOrReplaceTempView(name)
    for name, df in build_report_views(production, rules).items():
        df.createOrReplaceTempView(name)
        spark.sql(_FUNCTION_DDL.format(report=name))


def call_report(
    spark: SparkSession, report_name: str, character: str | None = None
) -> DataFrame:
    """Call a registered report. The character is passed as a bound parameter to prevent SQL injection."""
    if report_name not in REPORTS:
        raise ValueError(
            f"Unknown report {report_name!r}; choose from {', '.join(REPORTS)}"
        )
    return spark.sql(
        f"SELECT * FROM {report_name}(:character)", args={"character": character}
    )


def find_most_active_character(
    production: Tables, rules: Rules = DEFAULT_RULES
) -> str | None:
    """Return the character with the most reported sessions, breaking ties by ascending name."""
    session_counts = (
        get_reported_sessions(production, rules).groupBy("character_name").count()
    )
    top_row = session_counts.orderBy(F.desc("count"), "character_name").first()
    return top_row.character_name if top_row else None
