"""End-to-end job entry points that process a location from its input to the CSV reports under ``output``."""

import logging
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playledger.plans import retention
from playledger.plans.restatement import compare_reports
from playledger.plans.runs import run_from_events, run_from_staging, run_from_uploads
from playledger.reports.export import read_export, read_exports
from playledger.rules import DEFAULT_RULES, Rules
from playledger.runtime import map_concurrently
from playledger.sources.layout import OutputLayout
from playledger.sources.saved_files import read_uploads
from playledger.sources.tables import Tables, read_dungeons, read_events, read_table
from playledger.warehouse.inputs import open_staging, target

logger = logging.getLogger(__name__)

# Default rules for a restatement: lower thresholds, a later gold cutoff and two new spells.
PROPOSED_RULES = replace(
    DEFAULT_RULES,
    min_session_seconds=300,
    min_zone_seconds=60,
    gold_valid_after=datetime(2025, 11, 12),
    combat_spells=(
        *(
            spell
            for spell in DEFAULT_RULES.combat_spells
            if spell != "Create Healthstone"
        ),
        "Withering Hex",
    ),
    profession_spells=(*DEFAULT_RULES.profession_spells, "Ore Sifting"),
)

DEFAULT_CUTOFF = datetime(2025, 11, 1)


def files_to_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_id: str | None = None,
    character: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the five reports from saved files via staging and production; return the exported totals report."""
    layout = OutputLayout(spark, output)
    run_from_uploads(
        read_uploads(spark, data_dir),
        read_dungeons(spark, data_dir),
        layout,
        run_id,
        rules,
        character,
    )
    return read_export(layout.exports, "totals_report")


def events_to_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_id: str | None = None,
    character: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Sessionize game events, build the five reports via staging and production; return the exported zone report."""
    return _build_reports_from_events(
        spark, data_dir, OutputLayout(spark, output), run_id, character, rules
    )["zone_report"]


def rule_change_restatement(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    character: str | None = None,
    rules: Rules = DEFAULT_RULES,
    new_rules: Rules = PROPOSED_RULES,
) -> DataFrame:
    """Build reports from all events under the old and new rules, and compare them per character.

    Output for the new rules is written to the ``restated`` subdirectory.
    """
    layout = OutputLayout(spark, output)
    run_configs = {
        "old": (layout, rules),
        "new": (OutputLayout(spark, layout.path("restated")), new_rules),
    }

    def run_pipeline(_: str, run_config: tuple[OutputLayout, Rules]) -> Tables:
        return _build_reports_from_events(
            spark, data_dir, run_config[0], None, character, run_config[1]
        )

    return compare_reports(**map_concurrently(spark, run_pipeline, run_configs))


def purge_inactive_characters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Purge characters with no activity since ``cutoff``. A new location is first populated from the input."""
    layout = target(spark, data_dir, output)
    if not layout.staging.read():
        layout.staging.publish("store_staging", open_staging(spark, data_dir))
    if not layout.exports.read():
        run_from_staging(layout, rules=rules)
    counts_before = retention.count_rows_and_characters(layout, "before")
    if remaining_folders := retention.purge(layout, cutoff, rules):
        logger.warning(
            "Delete these copies from earlier runs to complete the erasure:\n%s",
            "\n".join(remaining_folders),
        )
    counts = counts_before.join(
        retention.count_rows_and_characters(layout, "after"), "dataset"
    )
    return counts.select(
        "dataset", "rows_before", "rows_after", "characters_before", "characters_after"
    )


def _build_reports_from_events(
    spark: SparkSession,
    data_dir: str,
    layout: OutputLayout,
    run_id: str | None,
    character: str | None,
    rules: Rules,
) -> Tables:
    inputs = (
        read_events(spark, data_dir),
        read_table(spark, data_dir, "spell_catalog"),
        read_dungeons(spark, data_dir),
    )
    run_from_events(*inputs, layout, run_id, rules, character)
    return read_exports(layout.exports)
