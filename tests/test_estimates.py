"""Tests for approximate and model-based queries: error bounds against exact values, and accuracy on held-out data."""

import itertools
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from aircheck.analytics import forecast, recommend, search
from aircheck.analytics.music import explode_artist_credits
from aircheck.functions import french
from aircheck.functions.text import tokens
from aircheck.ingest import history
from aircheck.plans import episodes, index, music, schedule, themes
from aircheck.plans.common_sql import BRAND, BROADCASTS_CTE
from aircheck.plans.schedule_sql import TRANSITIONS_CTE
from aircheck.sources.inputs import read_table, read_tables
from tests.builders import at, make_dataframe, snapshot
from tests.compare import assert_tables_equal, to_sorted_rows, run_sql


@pytest.fixture(params=["small_data", "medium_data", "awkward_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_quantiles(estimates, probabilities, values):
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        assert sum(value < estimate for value in values) <= (probability + 0.01) * len(
            values
        )
        assert sum(value <= estimate for value in values) >= (probability - 0.01) * len(
            values
        )


def test_latency_percentiles(spark, data_dir):
    sql = """SELECT CAST(snapshot_time AS DATE), list((epoch_us(received_at) - epoch_us(snapshot_time)) / 1e6)
        FROM (SELECT DISTINCT seq, snapshot_time, received_at FROM snapshots) GROUP BY ALL"""
    delays_by_day = dict(to_sorted_rows(run_sql(sql, data_dir)))
    for day, delivery_count, max_delay, *estimates in to_sorted_rows(
        index.approx_delivery_latency(spark, data_dir)
    ):
        delays = delays_by_day.pop(day)
        assert (delivery_count, max_delay) == (len(delays), max(delays))
        assert_quantiles(estimates, [0.5, 0.95, 0.99], delays)
    assert not delays_by_day


def test_duration_percentiles(spark, data_dir):
    sql = f"""WITH {BROADCASTS_CTE} SELECT brand, content_type, list(duration_s)
        FROM (SELECT *, {BRAND} AS brand FROM broadcasts WHERE duration_s IS NOT NULL) GROUP BY ALL"""
    durations_by_group = {
        (brand, content_type): durations
        for brand, content_type, durations in to_sorted_rows(run_sql(sql, data_dir))
    }
    for brand, content_type, count, *estimates in to_sorted_rows(
        schedule.approx_duration_quantiles(spark, data_dir)
    ):
        durations = durations_by_group.pop((brand, content_type))
        assert count == len(durations)
        assert_quantiles(estimates, [0.5, 0.9, 0.99], durations)
    assert not durations_by_group


def test_distinct_artist_and_track_estimates(spark, data_dir):
    sql = f"""SELECT brand, period, len([name FOR name IN list_distinct(flatten(list(track.artists))) IF name <> '']),
            count(DISTINCT track.id)
        FROM (SELECT {BRAND} AS brand, current_track AS track,
                unnest([strftime(broadcast_start, '%Y-%m-%d'), 'all']) AS period
            FROM snapshots WHERE content_type = 'music' AND broadcast_start IS NOT NULL)
        GROUP BY brand, period"""
    estimates = to_sorted_rows(music.approx_music_diversity(spark, data_dir))
    for estimate, exact in zip(
        estimates, to_sorted_rows(run_sql(sql, data_dir)), strict=True
    ):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.03)


def test_similar_shows_have_no_false_positives_and_high_recall(spark, data_dir):
    sql = """SELECT current_show.show_id AS show_id, flatten(list(DISTINCT themes))
        FROM snapshots WHERE show_id IS NOT NULL AND len(themes) > 0 GROUP BY show_id"""
    theme_sets = {
        show: set(paths) for show, paths in to_sorted_rows(run_sql(sql, data_dir))
    }
    jaccard_scores = {
        (a, b, len(theme_sets[a] & theme_sets[b]) / len(theme_sets[a] | theme_sets[b]))
        for a, b in itertools.permutations(theme_sets, 2)
    }
    exact_pairs = {row for row in jaccard_scores if row[2] >= 0.5}
    approx_pairs = to_sorted_rows(themes.approx_similar_shows(spark, data_dir))
    assert set(approx_pairs) <= exact_pairs and len(set(approx_pairs)) == len(
        approx_pairs
    )
    assert max(Counter(show for show, _, _ in approx_pairs).values()) <= 5
    assert len(approx_pairs) >= 0.95 * sum(
        min(5, count) for count in Counter(show for show, _, _ in exact_pairs).values()
    )


@pytest.mark.parametrize("data_dir", ["small_data", "medium_data"], indirect=True)
def test_next_content_model_beats_majority_baseline_and_is_calibrated(spark, data_dir):
    holdout_sql = f"""WITH {BROADCASTS_CTE}, {TRANSITIONS_CTE} SELECT seq, station_id, content_type, next_type AS actual_next
        FROM transitions WHERE next_start >= TIMESTAMPTZ '2026-03-12 00:00:00+00'"""
    predictions_df = schedule.next_content_model(spark, data_dir)
    assert_tables_equal(
        predictions_df.drop("predicted_next", "confidence"),
        run_sql(holdout_sql, data_dir),
    )

    rows = predictions_df.collect()
    accuracy = sum(row.predicted_next == row.actual_next for row in rows) / len(rows)
    assert (
        accuracy
        > max(Counter(row.actual_next for row in rows).values()) / len(rows) + 0.15
    )
    assert sum(row.confidence for row in rows) / len(rows) == pytest.approx(
        accuracy, abs=0.08
    )


def test_next_content_model_handles_unseen_stations_without_label_leakage(spark):
    def make_schedule(
        station_id: str, day: int, content_types: list[str]
    ) -> list[dict]:
        return [
            snapshot(
                station_id=station_id,
                content_type=content_type,
                broadcast_start=at(60 * n, days=day),
                broadcast_end=None,
            )
            for n, content_type in enumerate(content_types)
        ]

    rows = make_schedule("OLD", -1, ["show", "music"] * 10) + make_schedule(
        "NEW", 1, ["show", "blank"] * 30
    )
    predictions_df = forecast.backtest_next_content(
        make_dataframe(spark, "snapshots", rows), at()
    ).filter("content_type = 'show'")
    assert to_sorted_rows(
        predictions_df.select("actual_next", "predicted_next").distinct()
    ) == [("blank", "music")]


def test_recommended_artists_are_new_to_station_and_ranked_by_score(
    spark, data_dir, awkward_data
):
    broadcasts_df = history.broadcasts(read_table(spark, data_dir, "snapshots"))
    played_pairs = set(
        to_sorted_rows(
            explode_artist_credits(broadcasts_df).select("station_id", "artist")
        )
    )
    scores_by_station = defaultdict(list)
    for row in music.artist_recommender(spark, data_dir).orderBy("place").collect():
        assert (row.station_id, row.artist) not in played_pairs and (
            row.station_id,
            row.because_of,
        ) in played_pairs
        scores_by_station[row.station_id].append(row.score)
    # The edge-case dataset has few artists, so every station may have already played them all.
    assert scores_by_station or data_dir == awkward_data
    assert all(
        len(scores) <= 10 and scores == sorted(scores, reverse=True)
        for scores in scores_by_station.values()
    )


def test_artist_recommender_beats_popularity_baseline_on_holdout(spark, data_root):
    broadcasts_df = history.broadcasts(
        read_table(spark, str(data_root / "sf0.1"), "snapshots")
    )
    train_df = broadcasts_df.filter(F.col("broadcast_start") < at(days=-4))
    train_pairs = set(
        to_sorted_rows(explode_artist_credits(train_df).select("station_id", "artist"))
    )
    holdout_pairs = (
        set(
            to_sorted_rows(
                explode_artist_credits(broadcasts_df).select("station_id", "artist")
            )
        )
        - train_pairs
    )

    popular_artists = [
        artist
        for artist, _ in Counter(
            artist for _, artist in sorted(train_pairs)
        ).most_common()
    ]
    baseline_pairs = {
        (station_id, artist)
        for station_id in {station_id for station_id, _ in train_pairs}
        for artist in [
            artist
            for artist in popular_artists
            if (station_id, artist) not in train_pairs
        ][:10]
    }
    recommended_pairs = set(
        to_sorted_rows(
            recommend.recommend_artists(train_df).select("station_id", "artist")
        )
    )
    assert len(recommended_pairs & holdout_pairs) > 2 * len(
        baseline_pairs & holdout_pairs
    )


def test_stemmed_search_matches_word_variants(spark):
    titles = [
        "Les journaux culturels",
        "Une chanteuse bretonne",
        "Ils chantaient",
        "La météo",
    ]
    episodes_df = spark.createDataFrame(
        [(t, t, None) for t in titles],
        "episode_id string, title string, description string",
    )
    searches_df = make_dataframe(
        spark,
        "saved_searches",
        [{"search_id": 1, "query_text": "chanter le journal breton"}],
    )
    lexicon_df = make_dataframe(
        spark,
        "lexicon",
        [{"word": word, "is_stop": True} for word in ("le", "les", "la", "une")],
    )
    assert search.rank(episodes_df, searches_df, lexicon_df).isEmpty()
    ranked_df = search.rank(
        episodes_df, searches_df, lexicon_df, stem=french.stem
    ).orderBy("place")
    assert [row.episode_id for row in ranked_df.collect()] == [
        titles[1],
        titles[0],
        titles[2],
    ]


def test_stemming_does_not_reduce_hit_counts(spark, data_dir):
    unstemmed_counts, stemmed_counts = (
        Counter(row.search_id for row in query(spark, data_dir).collect())
        for query in (episodes.search_shows, episodes.search_shows_stemmed)
    )
    assert unstemmed_counts and unstemmed_counts <= stemmed_counts


def test_stemmed_scores_match_reference_bm25(spark, data_dir):
    snapshots_df, searches_df, lexicon_df = read_tables(
        spark, data_dir, "snapshots", "saved_searches", "lexicon"
    )
    stop_words = [row.word for row in lexicon_df.filter("is_stop").collect()]

    def extract_stems(text):
        return F.transform(
            F.filter(tokens(text), lambda token: ~token.isin(stop_words)), french.stem
        )

    episode_terms_df = history.episodes(snapshots_df).select(
        "episode_id", extract_stems(F.concat_ws(" ", "title", "description"))
    )
    corpus = {
        episode_id: Counter(terms) for episode_id, terms in episode_terms_df.collect()
    }
    doc_freqs = Counter(term for term_freqs in corpus.values() for term in term_freqs)
    avg_doc_length = sum(term_freqs.total() for term_freqs in corpus.values()) / len(
        corpus
    )

    def compute_bm25(term: str, term_freqs: Counter) -> float:
        idf = math.log(
            1 + (len(corpus) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
        )
        return (
            idf
            * 2.2
            * term_freqs[term]
            / (
                term_freqs[term]
                + 1.2 * (0.25 + 0.75 * term_freqs.total() / avg_doc_length)
            )
        )

    expected = {}
    for search_id, query_terms in searches_df.select(
        "search_id", extract_stems("query_text")
    ).collect():
        scores = {
            episode_id: sum(compute_bm25(term, term_freqs) for term in set(query_terms))
            for episode_id, term_freqs in corpus.items()
        }
        top_hits = sorted(
            (-round(score, 6), episode_id)
            for episode_id, score in scores.items()
            if score
        )[:10]
        expected |= {
            (search_id, rank, episode_id): scores[episode_id]
            for rank, (_, episode_id) in enumerate(top_hits, start=1)
        }
    actual = {
        row[:3]: row[3]
        for row in to_sorted_rows(episodes.search_shows_stemmed(spark, data_dir))
    }
    assert actual == pytest.approx(expected)
