"""Test running stages as separate commands on one output location, rule changes and purging inactive characters."""

import duckdb
import pytest
from playledger.plans import retention
from playledger.rules import COMBAT, LOGIN, LOGOUT, MONEY, ZONE_CHANGE
from playledger.schemas import STAGING
from playledger.sources import files
from playledger.sources.layout import OutputLayout
from tests.support.saved_text import build_staging_rows
from tests.support.tables import BASE_TIME, write_tables


def record(character, start=str(BASE_TIME), **overrides):
    spell_counts = {"spellCombatCount": {"Bolt": 1}, "spellProfessionCount": {"Ore": 1}}
    map_fields = {"zoneDurations": {"Road": 100, "Vault": 500}, **spell_counts}
    return {
        "character": character,
        "date": start,
        "sessionDuration": 600,
        **map_fields,
        **overrides,
    }


def write_staging_tables(folder, *records):
    return write_tables(folder, **build_staging_rows(records, ["Vault"]))


def test_purge_lists_copies_from_previous_run_without_deleting_them(spark, tmp_path):
    previous_run_dir = tmp_path / "production" / "session_data" / ("a" * 32)
    previous_run_dir.mkdir(parents=True)
    layout = OutputLayout(spark, str(tmp_path))
    layout.staging.publish(
        "load", {"stg_zones": spark.createDataFrame([], STAGING["stg_zones"])}
    )
    assert retention.purge(layout, BASE_TIME) == [f"file:{previous_run_dir}"]
    assert not files.remove_if_owned(spark, str(tmp_path)) and previous_run_dir.exists()
