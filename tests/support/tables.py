"""Helpers for building small input tables and comparing results."""

import math
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from playledger.schemas import INPUTS

BASE_TIME = datetime(2025, 11, 6, 10)


def timestamp_at(seconds):
    return BASE_TIME + timedelta(seconds=seconds)


def make_arrow_table(table_name, rows):
    unknown_columns = {column for row in rows for column in row} - set(
        INPUTS[table_name].names
    )
    assert not unknown_columns, f"{table_name} has no columns {unknown_columns}"
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUTS[table_name]))


def make_input_df(spark, table_name, rows):
    """Build an input DataFrame from dicts, filling omitted columns with nulls."""
    return spark.createDataFrame(make_arrow_table(table_name, rows), INPUTS[table_name])


def write_tables(folder, **tables):
    """Write all input tables to a folder as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in INPUTS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def make_events(*event_specs, character="Ada", first_seq=1):
    """Build on-time events from (offset in seconds, event name[, payload]) tuples."""
    return [
        {
            "seq": seq,
            "character_name": character,
            "event_time": timestamp_at(offset_seconds),
            "received_at": timestamp_at(offset_seconds),
            "event_name": event_name,
            **dict(*payload),
        }
        for seq, (offset_seconds, event_name, *payload) in enumerate(
            event_specs, first_seq
        )
    ]


def run_sql(data_dir, query):
    """Run a DuckDB query over the Parquet files in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def sql_rows(data_dir, query):
    return run_sql(data_dir, query)[1]


def _sort_key(row):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return repr(actual) == repr(expected) or math.isclose(
            actual, expected, rel_tol=1e-9, abs_tol=1e-9
        )
    return actual == expected


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, allowing for floating-point summation error."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)
