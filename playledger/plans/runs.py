"""End-to-end pipeline runs from raw input to exported reports.

Each stage publishes its output atomically under the run ID, and the next stage reads the published output.
Restarting a run with the same ID skips completed stages. Without an ID, every stage runs.
``character`` filters only the reports: the tables are shared, and dungeons are identified from all characters' visits.
"""

from pyspark.sql import DataFrame

from playledger.reports.dashboard import build_reports
from playledger.reports.export import export
from playledger.rules import DEFAULT_RULES, Rules
from playledger.schemas import STAGING
from playledger.sessions.records import build_session_records
from playledger.sources.layout import OutputLayout
from playledger.uploads.load import load
from playledger.warehouse import backup
from playledger.warehouse.production import refresh
from playledger.warehouse.staging import stage_records


def run_from_uploads(
    uploads: DataFrame,
    dungeons: DataFrame,
    layout: OutputLayout,
    run_id: str | None = None,
    rules: Rules = DEFAULT_RULES,
    character: str | None = None,
) -> None:
    """Load and back up staging, refresh production and export the reports."""
    if not layout.staging.has_applied(run_id):
        load(uploads, dungeons, layout.staging, label=run_id)
    run_from_staging(layout, run_id, rules, character)


def run_from_staging(
    layout: OutputLayout,
    run_id: str | None = None,
    rules: Rules = DEFAULT_RULES,
    character: str | None = None,
) -> None:
    """Back up the location's staging tables, refresh production and export the reports."""
    if not layout.backup().has_applied(run_id):
        backup.save(layout.staging.read(), layout.backup(), run_id)
    _refresh_and_export(layout, run_id, rules, character)


def run_from_events(
    events: DataFrame,
    catalog: DataFrame,
    dungeons: DataFrame,
    layout: OutputLayout,
    run_id: str | None = None,
    rules: Rules = DEFAULT_RULES,
    character: str | None = None,
) -> None:
    """Write the session log, load it into staging, refresh production and export the reports."""
    if not layout.session_log.has_applied(run_id):
        records = build_session_records(events, catalog, rules)
        layout.session_log.publish(
            "capture_session_records", {"sessions": records}, run_id
        )
    if not layout.staging.has_applied(run_id):
        staging_tables = stage_records(layout.session_log.read()["sessions"], dungeons)
        layout.staging.publish("stage_session_log", staging_tables, run_id)
    _refresh_and_export(layout, run_id, rules, character)


def _refresh_and_export(
    layout: OutputLayout, run_id: str | None, rules: Rules, character: str | None
) -> None:
    if not layout.production.has_applied(run_id):
        staging_tables = layout.staging.read()
        refresh(
            {name: staging_tables[name] for name in STAGING}, layout.production, run_id
        )
    if not layout.exports.has_applied(run_id):
        export(
            build_reports(layout.production.read(), rules, character),
            layout.exports,
            run_id,
        )
