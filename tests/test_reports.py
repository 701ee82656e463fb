"""Test the five reports on hand-written sessions, including their SQL registration and CSV export."""

import csv
from itertools import count
from pathlib import Path

import pytest
from playledger.reports import dashboard, named, sql
from playledger.rules import Rules
from playledger.sources.layout import OutputLayout
from playledger.sources.tables import read_staging
from playledger.warehouse.production import build_production_tables, refresh
from tests.support.plans import explain_plan
from tests.support.saved_text import build_staging_rows
from tests.support.tables import assert_same_rows, timestamp_at, make_input_df, run_sql


@pytest.fixture
def report(spark):
    def run_report(name, *records):
        defaults = {"character": "Ada", "sessionDuration": 600}
        staging_rows = build_staging_rows(
            [
                defaults | {"date": str(timestamp_at(n))} | record
                for n, record in enumerate(records)
            ],
            ["Vault"],
        )
        production_tables = build_production_tables(
            {
                table: make_input_df(spark, table, rows)
                for table, rows in staging_rows.items()
            }
        )
        return dashboard.REPORTS[name](production_tables).collect()

    return run_report


@pytest.mark.parametrize("name", dashboard.REPORTS)
def test_named_report_matches_reference_and_pushes_down_character_filter(
    spark, messy_dir, name
):
    named.register_reports(
        spark, build_production_tables(read_staging(spark, messy_dir))
    )
    _, all_rows = run_sql(messy_dir, getattr(sql, name.upper()))
    assert_same_rows(named.call_report(spark, name).collect(), all_rows)
    filtered_df = named.call_report(spark, name, "O'Neil")
    assert "EqualTo(character_name,O'Neil)" in explain_plan(filtered_df, "formatted")
    assert_same_rows(
        filtered_df.collect(), [row for row in all_rows if row[0] == "O'Neil"]
    )


def test_rejects_unknown_report_name_before_running_sql(spark):
    with pytest.raises(ValueError, match="Unknown report"):
        named.call_report(spark, "range(1) --")


def format_csv_field(value):
    if isinstance(value, float):
        return f"{value:z.4f}".replace("nan", "NaN").replace("inf", "Infinity")
    text = "" if value is None else str(value)
    return '"' + text.replace('"', '""') + '"' if set(text) & set(',"\r\n') else text


def test_published_tables_can_be_queried_with_custom_rules(spark, messy_dir, tmp_path):
    published_tables = refresh(
        read_staging(spark, messy_dir), OutputLayout(spark, str(tmp_path)).production
    )
    named.register_reports(spark, published_tables, Rules(min_session_seconds=300))
    assert spark.sql(
        "SELECT min(session_duration_seconds) FROM session_report()"
    ).first() == (480,)
    assert (
        spark.table("session_zones").count()
        == published_tables["session_zones"].count()
    )
