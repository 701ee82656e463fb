"""Streaming session log that applies batch sessionization incrementally as the watermark advances.

The feed is ordered by arrival, so no future on-time event can be older than the watermark (``horizon``): the latest
arrival time minus the allowed delay. Each micro-batch aggregates events older than the watermark and buffers newer ones
in storage, writing them only once. An open session's state holds its per-zone totals and the few readings that later
events depend on. That state does not grow with session length and never expires.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from playledger.functions.clock import epoch_seconds
from playledger.operators.timeline import next_value
from playledger.rules import DEFAULT_RULES, Rules
from playledger.runtime import checkpoint, map_concurrently
from playledger.schemas import GAME_EVENTS, LONG, SESSION_RECORD, columns
from playledger.sessions.fold import (
    BY_LOGOUT,
    SESSION_KEY,
    Measure,
    combine_measures,
    assign_sessions,
    extract_readings,
)
from playledger.sessions.measures import current_stay, with_catalog_names
from playledger.sessions.records import assemble_records, record_measure
from playledger.sources import files
from playledger.sources.versioned import VersionedTables
from playledger.streaming.punctuality import QUARANTINE_TABLE, quarantine_reason
from playledger.streaming.sinks import (
    Progress,
    foreach_batch_writer,
    open_state,
    read_batches,
    write_idempotent,
)

_LOGGED_SESSION = StructType([*columns(login_seq=LONG), *SESSION_RECORD])
_INITIAL_PROGRESS = {"horizon": -(2**62), "waiting": {}}


def writers(
    feed: DataFrame,
    catalog: DataFrame,
    location: str,
    rules: Rules = DEFAULT_RULES,
    provisional: bool = False,
) -> list[DataStreamWriter]:
    """Build the writer that appends completed sessions to the log and quarantines unusable events.

    With ``provisional``, also store the sessions that would be complete if no more events arrived. These are
    overwritten on each batch and appended to the log once final.
    """
    state = open_state(feed.sparkSession, location, "sessions")
    process_batch = partial(
        _fold_batch,
        location=location,
        state=state,
        rules=rules,
        provisional=provisional,
    )
    return [
        foreach_batch_writer(
            with_catalog_names(feed, catalog, rules), location, process_batch
        )
    ]


def read_log(spark: SparkSession, location: str) -> DataFrame:
    """Read all completed sessions, plus any provisional sessions stored by the latest batch."""
    completed_df = read_batches(spark, f"{location}/sessions", _LOGGED_SESSION)
    provisional_df = open_state(spark, location, "sessions").read().get("provisional")
    return (
        completed_df
        if provisional_df is None
        else completed_df.unionByName(provisional_df)
    )


def _fold_batch(
    events: DataFrame,
    batch: str,
    location: str,
    state: VersionedTables,
    rules: Rules,
    provisional: bool,
) -> None:
    """Sessionize one micro-batch. State is committed after all other writes, so an interruption loses no data."""
    if state.has_applied(batch):
        return
    spark = events.sparkSession
    measure = record_measure(rules)
    progress = Progress(spark, location)
    previous = progress.before(batch) or _INITIAL_PROGRESS
    event_second = F.col("second")
    is_valid = F.isnull("set_aside")

    incoming_df = checkpoint(
        extract_readings(
            events,
            combine_measures(measure, _arrival_measure(rules, previous["horizon"])),
        )
    )
    batch_watermark, max_event_second = (
        incoming_df.filter(is_valid).agg(F.max("horizon"), F.max(event_second)).first()
    )
    watermark = max(
        previous["horizon"],
        previous["horizon"] if batch_watermark is None else batch_watermark,
    )
    new_readings_df = readings_df = incoming_df.filter(
        is_valid & F.isnotnull("seq")
    ).drop("horizon", "set_aside")
    if previous["waiting"]:
        buffered_df = spark.read.schema(new_readings_df.schema).parquet(
            *(f"{location}/{buffer_dir}" for buffer_dir in previous["waiting"])
        )
        readings_df = new_readings_df.unionByName(
            buffered_df.filter(event_second >= previous["horizon"])
        )

    ready_df = (
        readings_df if provisional else readings_df.filter(event_second < watermark)
    )
    totals_df = checkpoint(
        _update_session_totals(
            state.read().get("tallies"), ready_df, measure, watermark
        )
    )
    total_cols = [*SESSION_KEY, "zone_name", *measure.amounts]
    logged_out_df = totals_df.filter(F.col("ended_by") == BY_LOGOUT)
    is_closed = F.col("is_closed")
    completed_df = logged_out_df.filter(is_closed).select(*total_cols)
    open_totals_df = totals_df.filter(~is_closed & F.col("is_settled")).select(
        *total_cols, "anchors"
    )
    buffer_dir = files.unique_path(f"{location}/_waiting")
    with state.transaction("sessions", batch) as transaction:
        transaction.retire(transaction.tables)
        writes = [
            lambda: write_idempotent(
                assemble_records(completed_df, rules), f"{location}/sessions/{batch}"
            ),
            lambda: write_idempotent(
                incoming_df.filter(~is_valid).select("set_aside.*"),
                f"{location}/{QUARANTINE_TABLE}/{batch}",
            ),
            lambda: new_readings_df.filter(event_second >= watermark).write.parquet(
                buffer_dir
            ),
            lambda: transaction.replace("tallies", open_totals_df),
        ]
        if provisional:
            sums = (F.sum(name).alias(name) for name in measure.amounts)
            provisional_df = (
                logged_out_df.filter(~is_closed)
                .groupBy(*SESSION_KEY, "zone_name")
                .agg(*sums)
            )
            writes.append(
                lambda: transaction.replace(
                    "provisional", assemble_records(provisional_df, rules)
                )
            )
        map_concurrently(spark, lambda _, write: write(), dict(enumerate(writes)))

        buffers = previous["waiting"] | {
            buffer_dir.removeprefix(f"{location}/"): max_event_second
        }
        active_buffers = {
            name: max_second
            for name, max_second in buffers.items()
            if max_second is not None and max_second >= watermark
        }
        progress.record(batch, {"horizon": watermark, "waiting": active_buffers})
    for name in buffers.keys() - active_buffers.keys():
        files.remove_if_owned(spark, f"{location}/{name}")


def _arrival_measure(rules: Rules, watermark: int) -> Measure:
    """Build a measure that captures each event's candidate watermark, and the full event if it must be quarantined."""
    reason = quarantine_reason(rules, watermark)
    return Measure(
        F.col("is_heartbeat") | reason.isNotNull(),
        readings={
            "horizon": epoch_seconds(F.col("received_at")) - rules.max_delay_seconds,
            "set_aside": F.when(
                reason.isNotNull(), F.struct(*GAME_EVENTS.names, reason.alias("reason"))
            ),
        },
    )


def _update_session_totals(
    open_totals_df: DataFrame | None,
    readings_df: DataFrame,
    measure: Measure,
    watermark: int,
) -> DataFrame:
    """Add readings to the totals per session, zone and side of the watermark, and record how each session ended.

    A session ``is_closed`` if it ended before the watermark. An open session's ``anchors`` are the latest finalized
    readings that later ones depend on: the login and one per lookup in ``measure.looks``. Anchors are included in the
    next batch as context but are not counted again.
    """
    event_second = F.col("second")
    is_logout = F.col("is_logout")
    reading = F.struct(
        "second",
        "seq",
        *(name for name in readings_df.columns if name not in ("second", "seq")),
    )
    anchor_conditions = [
        F.col("is_login"),
        *(lookup.value.isNotNull() for lookup in measure.looks.values()),
    ]
    boundary_measure = Measure(
        F.lit(False),
        looks={
            "next_marker": next_value(
                F.when(F.col("is_login") | is_logout, event_second)
            )
        },
    )
    is_closed = F.coalesce(
        F.when(is_logout, event_second).otherwise(F.col("next_marker")) < watermark,
        F.lit(False),
    )
    keep_in_state = ~is_closed & (event_second < watermark)

    input_df = readings_df.withColumn("is_new", F.lit(True))
    if open_totals_df is not None:
        input_df = input_df.unionByName(
            open_totals_df.select(
                F.inline(F.array_compact("anchors")), F.lit(False).alias("is_new")
            )
        )
    contributions_df = assign_sessions(
        input_df, combine_measures(measure, boundary_measure)
    ).select(
        *SESSION_KEY,
        current_stay()["zone_name"].alias("zone_name"),
        (event_second < watermark).alias("is_settled"),
        "ended_by",
        is_closed.alias("is_closed"),
        F.array(
            *(
                F.when(keep_in_state & is_anchor, reading)
                for is_anchor in anchor_conditions
            )
        ).alias("anchors"),
        *(
            F.when(F.col("is_new"), amount).alias(name)
            for name, amount in measure.amounts.items()
        ),
    )
    if open_totals_df is not None:
        contributions_df = contributions_df.unionByName(
            open_totals_df.withColumn("is_settled", F.lit(True)),
            allowMissingColumns=True,
        )
    status_cols = ("ended_by", "is_closed")
    return (
        contributions_df.groupBy(*SESSION_KEY, "zone_name", "is_settled")
        .agg(
            *(F.max(name).alias(name) for name in status_cols),
            F.array(
                *(
                    F.max(F.col("anchors")[index])
                    for index in range(len(anchor_conditions))
                )
            ).alias("anchors"),
            *(F.sum(name).alias(name) for name in measure.amounts),
        )
        .withColumns(
            {
                name: F.max(name).over(Window.partitionBy(*SESSION_KEY))
                for name in status_cols
            }
        )
    )
