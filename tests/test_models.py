"""Test that models beat naive baselines on held-out data, avoid temporal leakage and stay in range on dirty data."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from playledger.analytics.sql import MOVES
from playledger.models import churn, jobs, script_detection, scripted, similarity, zones
from playledger.operators.neighbours import find_nearest_neighbours
from playledger.operators.timeline import TASK_ROWS_SETTING
from playledger.rules import COMBAT, LOGIN, LOOT, MONEY, QUEST, SPELLCAST, ZONE_CHANGE
from playledger.runtime import temporary_settings
from playledger.sources.tables import read_table
from playledger.warehouse.played import read_played_sessions
from playledger.warehouse.sql import PLAYED_SESSIONS, START_TIMESTAMP_EXPR
from tests.support.tables import (
    assert_same_rows,
    make_input_df,
    sql_rows,
    make_events,
    write_tables,
)

CUTOFF_DATE = date(2026, 1, 1)


@pytest.fixture(params=["messy_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def has_signal(data_dir, large_dir):
    """The messy tables are pure noise, so only shapes and ranges can be checked on them."""
    return data_dir == large_dir


def neighbour_recall(data_dir, neighbour_rows):
    query = """SELECT character_name, zone_name, sum(duration_seconds)::DOUBLE FROM stg_zones
               WHERE character_name IS NOT NULL AND zone_name <> '' AND duration_seconds > 180 GROUP BY ALL"""
    profiles = (
        pd.DataFrame(sql_rows(data_dir, query))
        .pivot(index=0, columns=1, values=2)
        .fillna(0)
    )
    unit_vectors = profiles.to_numpy() / np.linalg.norm(profiles, axis=1, keepdims=True)
    cosine_similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosine_similarities, 0)

    hits, ranked_scores = 0, defaultdict(list)
    for character, neighbour, rank, score in sorted(
        neighbour_rows, key=lambda row: row[2]
    ):
        expected_scores = cosine_similarities[profiles.index.get_loc(character)]
        assert (
            0
            < score
            == pytest.approx(
                expected_scores[profiles.index.get_loc(neighbour)], rel=1e-9
            )
        )
        ranked_scores[character].append(score)
        assert len(ranked_scores[character]) == rank <= 5
        hits += (expected_scores > score + 1e-9).sum() < 5
    assert len({row[:2] for row in neighbour_rows}) == len(neighbour_rows)
    assert all(
        scores == sorted(scores, reverse=True) for scores in ranked_scores.values()
    )
    return hits / np.minimum((cosine_similarities > 0).sum(axis=1), 5).sum()


def test_similar_characters(spark, data_dir):
    assert (
        neighbour_recall(data_dir, jobs.similar_characters(spark, data_dir).collect())
        >= 0.9
    )


def test_full_recall_is_exact_with_duplicate_and_isolated_profiles_and_tiled_cells(
    spark, tmp_path
):
    rng = random.Random(6)
    durations = [
        (f"c{n}", f"z{rng.randrange(12)}", rng.randrange(181, 9000))
        for n in range(300)
        for _ in range(3)
    ]
    durations += [(f"twin{n}", "z1", 200 + n) for n in range(150)] + [
        ("loner", "island", 999)
    ]
    rows = [
        dict(zip(("character_name", "zone_name", "duration_seconds"), row, strict=True))
        for row in durations
    ]
    folder = write_tables(tmp_path, stg_zones=rows)
    profiles_df = similarity.build_zone_profiles(read_table(spark, folder, "stg_zones"))
    neighbours_df = find_nearest_neighbours(
        profiles_df, 5, recall=1, cell_rows=4, block_rows=12
    )
    assert neighbour_recall(folder, neighbours_df.collect()) == 1


def test_play_styles(spark, data_dir, has_signal):
    actual = jobs.play_style_clusters(spark, data_dir).collect()
    counter_columns = (
        "kills",
        "elite_kills",
        "quests_turned_in",
        "herb_gathering",
        "alchemy_creations",
        "jump_count",
    )
    rate_exprs = ", ".join(
        f"sum(greatest({name}, 0)) * 3600 / sum(session_duration)"
        for name in counter_columns
    )
    expected = sql_rows(
        data_dir,
        f"SELECT character_name, {rate_exprs} FROM {PLAYED_SESSIONS} GROUP BY 1",
    )
    assert_same_rows([row[:-1] for row in actual], expected)
    assert {row.style_id for row in actual} == set(range(6))

    features = pd.DataFrame(np.log1p([row[1:-1] for row in actual]))
    features = (features - features.mean()) / features.std()
    residuals = features - features.groupby(
        np.array([row.style_id for row in actual])
    ).transform("mean")
    assert (
        not has_signal
        or (residuals**2).to_numpy().sum() <= 0.35 * (features**2).to_numpy().sum()
    )


def test_churn(spark, data_dir, has_signal):
    predictions = jobs.churn_prediction(spark, data_dir).collect()
    labels_sql = f"""
        SELECT character_name, count(*) FILTER (started_at::DATE BETWEEN '2025-12-04' AND '2025-12-31') AS recent,
               count(*) FILTER (started_at::DATE BETWEEN '2026-01-01' AND '2026-01-14') = 0
        FROM {PLAYED_SESSIONS} GROUP BY 1 HAVING recent > 0"""
    assert_same_rows([row[:-1] for row in predictions], sql_rows(data_dir, labels_sql))
    assert all(0 <= row.churn_score <= 1 for row in predictions)
    churned_scores, retained_scores = (
        np.array([row.churn_score for row in predictions if row.churned == label])
        for label in (True, False)
    )
    assert not has_signal or (churned_scores[:, None] > retained_scores).mean() >= 0.85


def test_churn_scores_ignore_sessions_on_or_after_cutoff(spark, sample_dir):
    sessions_df = read_played_sessions(spark, sample_dir)
    pre_cutoff_df = sessions_df.where(F.col("start_text") < str(CUTOFF_DATE))
    assert_same_rows(
        *(
            churn.predict_churn(df, CUTOFF_DATE).drop("churned").collect()
            for df in (sessions_df, pre_cutoff_df)
        )
    )


def test_gold_backfill(spark, data_dir, has_signal):
    predictions = jobs.gold_backfill_model(spark, data_dir).collect()
    valid_gold_filter = (
        "started_at > '2025-11-05' AND isfinite(gold_earned) AND gold_earned > 0"
    )
    select_clause = "SELECT character_name, started_at, session_duration"
    query = f"""{select_clause}, 'backfill', NULL FROM {PLAYED_SESSIONS} WHERE started_at <= '2025-11-05'
                UNION ALL {select_clause}, 'test', gold_earned FROM {PLAYED_SESSIONS} WHERE {valid_gold_filter} AND started_at >= '{CUTOFF_DATE}'"""
    assert_same_rows([row[:-1] for row in predictions], sql_rows(data_dir, query))
    assert all(0 <= row.estimated_gold < float("inf") for row in predictions)

    training_sql = f"FROM {PLAYED_SESSIONS} WHERE {valid_gold_filter} AND started_at < '{CUTOFF_DATE}'"
    [(median,)] = sql_rows(data_dir, f"SELECT median(gold_earned) {training_sql}")
    actual, estimated = np.array(
        [row[-2:] for row in predictions if row.row_role == "test"]
    ).T
    assert not has_signal or np.median(abs(actual - estimated)) <= 0.4 * np.median(
        abs(actual - median)
    )


def test_dungeon_recommendations(spark, data_dir, has_signal):
    all_dungeons = {name for (name,) in sql_rows(data_dir, "FROM dungeon_list")}
    train_visits = defaultdict(set)
    test_visits = defaultdict(set)
    visits_sql = f"SELECT character_name, zone_name, {START_TIMESTAMP_EXPR} < '{CUTOFF_DATE}' FROM stg_dungeons WHERE {START_TIMESTAMP_EXPR} IS NOT NULL"
    for character, dungeon, is_before_cutoff in sql_rows(data_dir, visits_sql):
        if character is not None and dungeon in all_dungeons:
            (train_visits if is_before_cutoff else test_visits)[character].add(dungeon)

    recommendations = defaultdict(dict)
    for character, rank, dungeon in jobs.dungeon_recommendations(
        spark, data_dir
    ).collect():
        recommendations[character][rank] = dungeon
    assert recommendations.keys() <= train_visits.keys()

    visitor_counts = Counter(
        dungeon for visited in train_visits.values() for dungeon in visited
    )
    hits = baseline_hits = 0
    for character, visited in train_visits.items():
        most_popular = sorted(
            all_dungeons - visited,
            key=lambda dungeon: (-visitor_counts[dungeon], dungeon),
        )[:3]
        recommended = set(recommendations[character].values())
        assert sorted(recommendations[character]) == list(
            range(1, len(most_popular) + 1)
        )
        assert (
            len(recommended) == len(most_popular)
            and recommended <= all_dungeons - visited
        )
        hits += bool(recommended & test_visits[character])
        baseline_hits += bool(set(most_popular) & test_visits[character])
    assert not has_signal or hits >= 1.3 * baseline_hits


def test_next_zone(spark, data_dir, has_signal):
    predictions = jobs.next_zone_prediction(spark, data_dir).collect()
    held_out_sql = f"{MOVES} SELECT seq, character_name, from_zone, to_zone FROM moves WHERE event_time >= '{CUTOFF_DATE}'"
    assert_same_rows(
        [row[:-1] for row in predictions], sql_rows(data_dir, held_out_sql)
    )
    assert all(row.predicted_zone not in (None, row.from_zone) for row in predictions)
    [(most_common_zone,)] = sql_rows(
        data_dir,
        f"{MOVES} SELECT mode(to_zone) FROM moves WHERE event_time < '{CUTOFF_DATE}'",
    )
    correct_count = sum(row.predicted_zone == row.to_zone for row in predictions)
    assert not has_signal or correct_count >= 3 * sum(
        row.to_zone == most_common_zone for row in predictions
    )


def test_next_zone_falls_back_when_origin_has_no_training_transitions(spark):
    event_specs = [
        (0, LOGIN, "A"),
        (1, ZONE_CHANGE, "B"),
        (10**7, ZONE_CHANGE, "C"),
        (10**7, ZONE_CHANGE, "D"),
    ]
    events_df = make_input_df(
        spark,
        "game_events",
        make_events(
            *((second, name, {"zone_name": zone}) for second, name, zone in event_specs)
        ),
    )
    predictions = zones.predict_next_zone(events_df, CUTOFF_DATE).collect()
    assert {row.from_zone: row.predicted_zone for row in predictions} == {
        "B": "A",
        "C": "B",
    }


def test_zone_forecast(spark, data_dir, has_signal):
    forecasts = jobs.zone_visit_forecast(spark, data_dir).collect()
    visits_sql = f"SELECT zone_name, {START_TIMESTAMP_EXPR}::DATE AS day FROM stg_zones WHERE zone_name <> '' AND day IS NOT NULL"
    visit_counts = Counter(sql_rows(data_dir, visits_sql))
    forecast_days = [CUTOFF_DATE + timedelta(offset) for offset in range(14)]
    known_zones = {zone for zone, day in visit_counts if day < CUTOFF_DATE}
    expected = [
        (zone, day, visit_counts[zone, day])
        for zone in known_zones
        for day in forecast_days
    ]
    assert_same_rows([row[:-1] for row in forecasts], expected)
    assert all(0 <= row.forecast_visits < float("inf") for row in forecasts)

    model_error = sum(abs(forecast - actual) for *_, actual, forecast in forecasts)
    baseline_days = {
        day: CUTOFF_DATE + timedelta(offset % 7 - 7)
        for offset, day in enumerate(forecast_days)
    }
    seasonal_naive_error = sum(
        abs(visit_counts[zone, baseline_days[day]] - actual)
        for zone, day, actual, _ in forecasts
    )
    assert not has_signal or model_error <= 0.85 * seasonal_naive_error


def test_script_score_is_high_for_looping_script_and_low_for_short_history(spark):
    rng = random.Random(7)
    events = make_events(
        *((5 * n, [COMBAT, LOOT][n % 2]) for n in range(400)), character="script"
    )
    events += make_events(
        (0, COMBAT), (5, COMBAT), (10, COMBAT), character="brief", first_seq=500
    )
    events += make_events((0, "PING"), character="silent", first_seq=600)
    for player_id in range(1, 30):
        seconds = np.cumsum(
            [int(rng.lognormvariate(2.5, 1.5)) for _ in range(400)]
        ).tolist()
        event_specs = (
            (second, rng.choice([COMBAT, COMBAT, LOOT, MONEY, QUEST, SPELLCAST]))
            for second in seconds
        )
        events += make_events(
            *event_specs, character=f"person {player_id}", first_seq=1000 * player_id
        )
    scores_df = scripted.score_scripted_play(
        make_input_df(spark, "game_events", events + events[:50])
    )
    scores = {row.character_name: row.script_score for row in scores_df.collect()}
    assert len(scores) == 32
    assert scores.pop("script") > 0.9
    assert max(scores.values()) < 0.2


def test_most_active_character_has_highest_script_score(spark, large_dir):
    [(most_active,)] = sql_rows(
        large_dir, "SELECT mode(character_name) FROM game_events"
    )
    assert (
        jobs.scripted_play_scores(spark, large_dir)
        .orderBy(F.desc("script_score"))
        .first()
        .character_name
        == most_active
    )


def test_recommendations_from_a_long_dungeon_list(spark, tmp_path):
    visits = [("A", "d5"), ("B", "d5"), ("B", "d1000")]
    staging_rows = [
        {"character_name": name, "start_text": "2025-11-06 10:00:00", "zone_name": zone}
        for name, zone in visits
    ]
    folder = write_tables(
        tmp_path,
        stg_dungeons=staging_rows,
        dungeon_list=[{"dungeon_name": f"d{n}"} for n in range(1001)],
    )
    actual = (
        jobs.dungeon_recommendations(spark, folder)
        .where("character_name = 'A'")
        .collect()
    )
    assert sorted(actual) == [("A", 1, "d1000"), ("A", 2, "d0"), ("A", 3, "d1")]


def test_detects_scripts_among_held_out_characters(spark, large_dir):
    predictions = jobs.trial_script_detection(spark, large_dir).collect()
    assert [(len(predictions),)] == sql_rows(
        large_dir, "SELECT count(DISTINCT character_name) FROM trial_events"
    )
    scripted_scores, human_scores = (
        np.array(
            [
                row.script_score
                for row in predictions
                if row.held_out and row.judged_scripted is label
            ]
        )
        for label in (True, False)
    )
    assert (scripted_scores[:, None] > human_scores).mean() >= 0.85


@pytest.mark.parametrize("characters", [20, 40])
def test_script_detection_partition_count_scales_with_event_count(spark, characters):
    event_specs = [(7 * n, [COMBAT, LOOT][n % 2]) for n in range(50)]
    events = [
        event
        for n in range(characters)
        for event in make_events(
            *event_specs, character=f"trial {n}", first_seq=100 * n
        )
    ]
    input_dfs = make_input_df(spark, "game_events", events), make_input_df(
        spark, "script_reviews", []
    )
    with temporary_settings(
        spark,
        {
            TASK_ROWS_SETTING: "50",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        settings_before = spark.conf.getAll
        predictions_df = script_detection.detect_scripts(*input_dfs)
        assert spark.conf.getAll == settings_before
    assert predictions_df.rdd.getNumPartitions() == characters
    assert [row.step_count for row in predictions_df.collect()] == [48] * characters
