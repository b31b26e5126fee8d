"""Tests for theme and editorial reports on synthetic broadcasts, with hand-computed expected values."""

from datetime import date

import pytest

from aircheck.analytics import editorial, themes
from aircheck.ingest.history import episodes
from tests.builders import NOON, make_broadcast, at, make_dataframe, snapshot, station
from tests.compare import assert_rows


@pytest.fixture(scope="module")
def grid(spark):
    rows = [
        make_broadcast(
            0, themes=["arts/film", "arts/film", "arts/dance"], current_show={"id": "e"}
        ),
        make_broadcast(
            0.99,
            station_id="BETA",
            themes=["arts/film", "news"],
            current_show={"id": "e"},
        ),
        make_broadcast(1, station_id="GAMMA", themes=["news"], snapshot_time=at(300)),
        make_broadcast(None, station_id="BETA", themes=["arts/dance"]),
        make_broadcast(0, themes=None),
    ]
    return make_dataframe(spark, "snapshots", rows)


def make_episodes_with_descriptions(
    spark, **texts_by_id: tuple[str | None, str | None]
):
    shows = [
        {"id": episode_id, "title": title, "description": description}
        for episode_id, (title, description) in texts_by_id.items()
    ]
    return episodes(
        make_dataframe(
            spark, "snapshots", [snapshot(current_show=show) for show in shows]
        )
    )


def test_broadcast_is_counted_once_per_theme_and_level(grid):
    assert_rows(
        themes.compute_theme_distribution(grid),
        (1, "arts", 3, 3 / 4),
        (1, "news", 2, 2 / 4),
        (2, "arts/film", 2, 2 / 3),
        (2, "arts/dance", 2, 2 / 3),
    )


def test_hour_of_day_distribution_includes_empty_hours_with_null_share(grid):
    empty_hour_rows = [
        (hour, category, 0, None)
        for hour in set(range(24)) - {12, 13}
        for category in ("arts", "news")
    ]
    active_hour_rows = [
        (12, "arts", 2, 1),
        (12, "news", 1, 1 / 2),
        (13, "arts", 0, 0),
        (13, "news", 1, 1),
    ]
    assert_rows(
        themes.compute_hour_of_day_distribution(grid),
        *active_hour_rows,
        *empty_hour_rows
    )


def test_vocabulary_contains_only_observed_themes(spark, grid):
    assert_rows(
        themes.build_theme_vocabulary(
            grid, spark.sql("VALUES ('news'), ('sport') AS listed(theme)")
        ),
        ("arts/film", NOON, NOON, 2, False),
        ("arts/dance", NOON, NOON, 2, False),
        ("news", NOON, at(300), 2, True),
    )


def test_special_coverage_requires_min_stations_in_same_hour(grid):
    assert_rows(
        themes.detect_special_coverage(grid, min_stations=2),
        (NOON, "arts/film", 2, 2, 1),
    )


def test_theme_overlap_compares_only_stations_in_same_network(spark, grid):
    stations_df = make_dataframe(
        spark, "stations", [station(), station("BETA"), station("GAMMA", network_id=2)]
    )
    assert_rows(
        themes.compute_station_theme_overlap(grid, stations_df),
        (date(2026, 3, 13), "ALPHA", "BETA", 1, 1, 1 / 3),
    )


def test_theme_trends_use_requested_grains_and_start_weeks_on_monday(spark):
    broadcasts_df = make_dataframe(
        spark,
        "snapshots",
        [make_broadcast(start, themes=["a"]) for start in (59.99, 60, 60, None)],
    )
    weekly_rows = [
        ("week", date(2026, 3, 9), "a", 1, None),
        ("week", date(2026, 3, 16), "a", 2, 1),
    ]
    daily_rows = [
        ("day", date(2026, 3, 15), "a", 1, None),
        ("day", date(2026, 3, 16), "a", 2, 1),
    ]
    assert_rows(themes.compute_theme_trends(broadcasts_df), *daily_rows, *weekly_rows)
    assert_rows(themes.compute_theme_trends(broadcasts_df, ["week"]), *weekly_rows)
    with pytest.raises(ValueError, match="day, week"):
        themes.compute_theme_trends(broadcasts_df, ["month"])


def test_person_mention_requires_name_tokens_in_order_within_one_field(spark):
    episodes_df = make_episodes_with_descriptions(
        spark,
        both=("ÉLO VARNE", "Avec Elo Varne, puis Elo Varne."),
        untitled=(None, "elo-varne"),
        split=("Elo", "Et Varne"),
        reversed=("Varne Elo", None),
    )
    people_df = make_dataframe(
        spark,
        "personalities",
        [{"person_id": 1, "full_name": "Élo Varne"}, {"person_id": 2}],
    )
    assert_rows(
        editorial.find_person_mentions(episodes_df, people_df),
        (1, "both", None, True, True),
        (1, "untitled", None, False, True),
    )


def test_sentiment_is_neutral_when_polarities_sum_to_zero(spark):
    episodes_df = make_episodes_with_descriptions(
        spark,
        tie=(None, "Beau et laid"),
        glad=(None, "beau beau"),
        empty=("laid", ""),
        no=("a", None),
    )
    lexicon_df = make_dataframe(
        spark,
        "lexicon",
        [{"word": "beau", "polarity": 1}, {"word": "laid", "polarity": -1}],
    )
    assert_rows(
        editorial.sentiment(episodes_df, lexicon_df),
        ("tie", 3, 2, 0, "neutral"),
        ("glad", 2, 2, 2, "positive"),
        ("empty", 0, 0, 0, "neutral"),
    )


def test_new_podcast_uses_first_record_of_earliest_poll(spark):
    observations = [
        ("new", "later", 300),
        ("new", "first", 0),
        ("new", "tied", 0),
        ("old", "known", 0),
        (None, "", 0),
    ]
    rows = [
        snapshot(
            podcast_episode={"id": podcast_id, "title": title},
            snapshot_time=at(offset_s),
        )
        for podcast_id, title, offset_s in observations
    ]
    new_podcasts_df = editorial.find_new_podcasts(
        make_dataframe(spark, "snapshots", rows),
        spark.sql("SELECT 'old' AS podcast_id"),
    )
    assert_rows(new_podcasts_df, ("new", NOON, "ALPHA", None, "first", None, None))
