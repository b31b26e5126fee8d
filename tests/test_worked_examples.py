"""Small synthetic test cases with hand-computed expected results."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from aircheck.analytics import airtime, collection, monitoring, recommend, themes
from aircheck.functions import french, text
from aircheck.ingest import responses
from aircheck.ingest.stations import attach_location
from tests.builders import (
    make_broadcast,
    at,
    make_dataframe,
    response,
    snapshot,
    station,
)
from tests.compare import assert_tables_equal, to_sorted_rows


def stem_word_groups(spark, groups: list[str]) -> list[list[str]]:
    words_df = spark.createDataFrame([(group,) for group in groups], "words string")
    return [
        row[0]
        for row in words_df.select(
            F.array_distinct(F.transform(text.tokens("words"), french.stem))
        ).collect()
    ]


def test_long_schedule_gaps_and_overlaps_are_reported(spark):
    grid_df = make_dataframe(
        spark,
        "snapshots",
        [
            make_broadcast(0, 0.5),
            make_broadcast(3, 7),
            make_broadcast(6, 8),
            make_broadcast(8),
            make_broadcast(10, 11),
        ],
    )
    assert to_sorted_rows(monitoring.count_schedule_gaps(grid_df)) == [
        ("ALPHA", date(2026, 3, 13), 3, 1, 9000, 1, 3600)
    ]


def test_cached_response_expires_at_step_end_and_can_go_stale(spark):
    polls = [
        make_broadcast(0, 1, snapshot_time=at(minutes=minute)) for minute in (0, 20)
    ]
    polls += [
        make_broadcast(0.5, 2, snapshot_time=at(minutes=minute))
        for minute in (40, 50, 60, 61, 90)
    ]
    polls += [
        make_broadcast(2, None, snapshot_time=at(minutes=minute))
        for minute in (130, 135)
    ]
    assert to_sorted_rows(
        collection.estimate_cache_savings(make_dataframe(spark, "snapshots", polls))
    ) == [("ALPHA", 9, 5, 3, 5 / 9)]


def test_polling_plan_lists_monitored_stations(spark):
    outcomes_df = responses.get_response_outcomes(
        make_dataframe(
            spark, "grid_responses", [response({}), response(station_id="MUTE")]
        )
    )
    stations_df = make_dataframe(
        spark,
        "stations",
        [station(), station("MUTE"), station("NEW"), station("OFF", monitored=False)],
    )
    plan_df = collection.build_polling_plan(outcomes_df, stations_df).select(
        "station_id", "worth_polling", "interval_s", "daily_requests"
    )
    assert to_sorted_rows(plan_df) == [
        ("ALPHA", True, 180, 480),
        ("MUTE", False, None, 0),
        ("NEW", True, 180, 480),
    ]


def test_recommendation_can_use_low_ranked_neighbour(spark):
    known_artists = [f"known {i:02}" for i in range(40)]
    station_artists = [("ALPHA", known_artists), ("BETA", [*known_artists, "new"])]
    plays = [
        make_broadcast(
            0,
            station_id=station_id,
            content_type="music",
            current_track={"artists": artists},
        )
        for station_id, artists in station_artists
    ]
    recommendations = to_sorted_rows(
        recommend.recommend_artists(make_dataframe(spark, "snapshots", plays))
    )
    assert recommendations == [
        ("ALPHA", 1, "new", pytest.approx(40 * 0.693147 / 2**0.5), "known 00")
    ]


def test_hourly_theme_trends_span_midnight(spark):
    grid = [
        make_broadcast(11, themes=["a", "a"]),
        make_broadcast(11.9, themes=["a"]),
        make_broadcast(12, themes=["a"]),
        make_broadcast(13),
    ]
    trends_df = themes.compute_hourly_theme_trends(
        make_dataframe(
            spark, "snapshots", [*grid, snapshot(broadcast_start=None, themes=["b"])]
        )
    )
    assert to_sorted_rows(trends_df) == [
        (at(hours=11), "a", 2, None),
        (at(hours=12), "a", 1, -1),
        (at(hours=13), "a", 0, -1),
    ]


def test_weekly_shows_ends_week_at_midnight_on_sunday(spark):
    show = {"current_show": {"show_id": "s", "id": "e"}}
    grid = [
        make_broadcast(0, 1, has_podcast=True, **show),
        make_broadcast(59.9, 59, station_id="BETA", **show),
        make_broadcast(60, **show),
    ]
    catalog_df = spark.createDataFrame(
        [("s", "Title", None)], "show_id string, title string, rss_url string"
    )
    assert sorted(
        airtime.weekly_shows(
            make_dataframe(spark, "snapshots", [*grid, make_broadcast(1)]), catalog_df
        ).collect()
    ) == [
        (date(2026, 3, 9), "s", "Title", None, 2, 2, 1, 3600, 0.5),
        (date(2026, 3, 16), "s", "Title", None, 1, 1, 1, 0, 0),
    ]


def test_json_parsing_rejects_trailing_content_and_accepts_duplicate_keys(spark):
    valid_body = '{"data": {"grid": [{"id": "a", "diffusion": {"title": "old", "title": "new"}}]}}'
    suffixes = [
        "",
        '],"x":[',
        '],"complete":true} junk',
        f'],"items":[{{}},{valid_body}',
        ',{"_seal":0}]}',
        '],"x":[{}',
    ]
    responses_df = make_dataframe(
        spark,
        "grid_responses",
        [response(body=valid_body + suffix) for suffix in suffixes],
    )
    reasons = [
        row.reason
        for row in responses.get_response_outcomes(responses_df)
        .orderBy("response_id")
        .collect()
    ]
    assert reasons == [None] + ["bad_json"] * 5
    assert to_sorted_rows(
        responses.extract_grid_steps(responses_df).select("current_show.title")
    ) == [("new",)]


def test_attach_location_matches_with_and_without_broadcast_join(spark):
    stations_df = make_dataframe(
        spark,
        "stations",
        [station(station_group="local", lat=1.0, lon=2.0), station("BETA")],
    )
    responses_df = make_dataframe(
        spark,
        "grid_responses",
        [
            response(station_id=station_id)
            for station_id in ["ALPHA", "BETA", "OTHER"] * 20
        ],
    )
    assert_tables_equal(
        attach_location(responses_df, stations_df, max_broadcast=0),
        attach_location(responses_df, stations_df),
    )


def test_irregular_forms_share_a_stem(spark):
    word_families = """nouveau nouvelle, beau belle, public publique, blanc blanche, long longue, travail travaux,
        vendre vend vendu, prendre prend, entendre entendu, écrire écrit, jumeau jumelles, grec grecque, franc franche,
        vitrail vitraux, perdre perdons perdue perdrait, battre battu, conduire conduite, parler parlons parlent,
        aimer aimons aiment, jouer jouons jouent, maison maisons, passion passions"""
    assert [
        stems
        for stems in stem_word_groups(spark, word_families.split(","))
        if len(stems) > 1
    ] == []


def test_similar_unrelated_words_have_distinct_stems(spark):
    unrelated_pairs = """Paris parent, mai maison, passion passer, poisson poison, mission mise, salon sale, raison raie,
        coton côte, saison sais, talent talon"""
    assert [
        stems
        for stems in stem_word_groups(spark, unrelated_pairs.split(","))
        if len(stems) < 2
    ] == []


def test_stemmer_generalizes_to_held_out_words(spark):
    """Evaluate on held-out words, including those that suffix rules get wrong. Don't tune the rules on them."""
    word_families = """cheval chevaux, hôpital hôpitaux, bateau bateaux, château châteaux, genou genoux, neveu neveux,
        national nationale nationaux nationales, ancien ancienne anciens, musicien musicienne,
        heureux heureuse heureuses, danseur danseuse, directeur directrice, neuf neuve, actif active actives,
        léger légère, boulanger boulangère, muet muette, gros grosse, cruel cruelle, vert verte verts, turc turque,
        complet complète, marcher marche marchons marchaient marché, regarder regardez regardent regardera,
        choisir choisit choisissent choisi, grandir grandissait grandi, répondre répond répondu répondent,
        attendre attend attendait attendue, descendre descend descendu, traduire traduit traduite,
        raconter raconte racontée racontaient, écouter écoutons écoutent, mordre mord mordu, manger mangeons mangeait,
        lancer lançons lancé, doux douce, sec sèche, fou folle, venir vient venu, recevoir reçoit reçu""".split(
        ","
    )
    unrelated_pairs = """mer mère, port porc, vent vendre, cour courage, bal ballon, bout bouton, char charbon, mont montre,
        sol soldat, pain peine, fil filon, patron patrie, serpent serpe, argent argile, canon canne, camion came,
        melon mêler, mouton mouche, chat château, tour tourment""".split(
        ","
    )
    assert (
        sum(len(stems) == 1 for stems in stem_word_groups(spark, word_families))
        / len(word_families)
        >= 0.875
    )
    assert (
        sum(len(stems) == 2 for stems in stem_word_groups(spark, unrelated_pairs))
        / len(unrelated_pairs)
        >= 0.75
    )


def test_artist_on_every_station_does_not_materialize_station_pairs(spark, monkeypatch):
    def make_play(station_id: str) -> dict:
        return make_broadcast(
            0,
            station_id=station_id,
            content_type="music",
            current_track={"artists": ["star", station_id]},
        )

    def checkpoint_spy(df):
        row_counts.append((checkpointed_df := original_checkpointed(df)).count())
        return checkpointed_df

    station_ids = [f"{i:02}" for i in range(60)]
    row_counts = []
    original_checkpointed = recommend.checkpointed
    monkeypatch.setattr(recommend, "checkpointed", checkpoint_spy)
    recommendations_df = recommend.recommend_artists(
        make_dataframe(
            spark, "snapshots", [make_play(station_id) for station_id in station_ids]
        ),
        count=1,
    )
    score = pytest.approx(0.693147 / 60**0.5)
    assert to_sorted_rows(recommendations_df) == [
        (station_id, 1, "01" if station_id == "00" else "00", score, "star")
        for station_id in station_ids
    ]
    assert max(row_counts) <= 2 * len(station_ids)
