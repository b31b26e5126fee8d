"""Tests for column expressions, checked against plain Python equivalents where they exist."""

import re
import unicodedata
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aircheck.functions import french, text, themes, times
from aircheck.functions.geo import distance_km
from aircheck.functions.json import parse_object
from aircheck.ingest.stations import station_name
from tests.builders import NOON, at, records

few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)
instants = st.datetimes(
    datetime(1900, 1, 1), datetime(2200, 1, 1), timezones=st.just(UTC)
)


def apply(spark, column_fn, values, data_type="string") -> list:
    df = spark.range(1).select(
        F.explode(F.array(*(F.lit(value).cast(data_type) for value in values))).alias(
            "value"
        )
    )
    return [
        row["result"]
        for row in records(df.select(column_fn(F.col("value")).alias("result")))
    ]


@few_examples
@given(st.lists(instants, min_size=20, max_size=20))
def test_iso_format_and_calendar_fields_match_python(spark, values):
    def build_time_fields(ts):
        iso = times.to_iso(ts)
        return F.struct(
            iso,
            times.parse_iso(iso),
            times.utc_date(ts),
            times.floor_time(ts, times.HOUR),
        )

    expected = [
        (ts.isoformat(), ts, ts.date(), ts.replace(minute=0, second=0, microsecond=0))
        for ts in values
    ]
    assert [
        tuple(row.values())
        for row in apply(spark, build_time_fields, values, "timestamp")
    ] == expected


def test_to_iso_omits_fractional_seconds_only_when_zero(spark):
    assert apply(spark, times.to_iso, [NOON, at(0.12), None], "timestamp") == [
        "2026-03-13T12:00:00+00:00",
        "2026-03-13T12:00:00.120000+00:00",
        None,
    ]


def test_parse_iso_honours_offsets_and_defaults_to_utc(spark):
    inputs = [
        "2026-03-13T12:00:00Z",
        "2026-03-13T13:00:00+01:00",
        "2026-03-13T07:30:00-0430",
        "2026-03-13T12:00:00",
    ]
    assert apply(spark, times.parse_iso, inputs) == [NOON] * 4


def test_parse_iso_is_stricter_than_cast(spark):
    inputs = [
        "2026",
        "2026-03-13",
        "12:00:00",
        "now",
        "",
        "2026-02-30T12:00:00Z",
        "2026-03-13T12:00:00Z\n",
        None,
    ]
    assert apply(spark, times.parse_iso, inputs) == [None] * len(inputs)


def test_from_epoch_returns_null_for_out_of_range_values(spark):
    assert apply(spark, times.from_epoch, [2**62, -(2**62)], "bigint") == [None, None]


def test_parse_object_requires_exactly_one_json_object(spark):
    # Synthetic examples of malformed JSON.
    malformed = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1},{"a": 2}',
        "{'a': 1}",
        '{"a": NaN}',
        "",
        None,
    ]
    inputs = [*malformed, '[{"a": 1}]', "null", "1"]
    assert apply(
        spark, lambda value: parse_object(value, "struct<a: int>"), inputs
    ) == [None] * len(inputs)


def test_parse_object_nulls_only_the_field_with_a_type_mismatch(spark):
    parsed = apply(
        spark,
        lambda value: parse_object(value, "struct<a: int, b: int>"),
        ['{"a": [], "b": 2}', " {} "],
    )
    assert parsed == [{"a": None, "b": 2}, {"a": None, "b": None}]


@few_examples
@given(st.lists(st.text("aZéÉçñœßøйά́'’-_ \xa0\n19🎙<>"), min_size=20, max_size=20))
def test_tokens_match_unicode_normalisation(spark, values):
    def tokenize_in_python(value: str) -> list[str]:
        decomposed = unicodedata.normalize("NFD", value.lower())
        return re.findall(
            r"[^\W_]+",
            "".join(char for char in decomposed if not unicodedata.combining(char)),
        )

    assert apply(spark, text.tokens, values) == [
        tokenize_in_python(value) for value in values
    ]


def test_highlight_matches_whole_words_and_preserves_original_text(spark):
    highlighted = apply(
        spark,
        lambda value: text.highlight(text.split_text_segments(value), F.lit(["ete"])),
        ["L’ÉTÉ, été étés"],
    )
    assert highlighted == ["L’<em>ÉTÉ</em>, <em>été</em> étés"]


def test_station_name_converts_id_to_title_case(spark):
    station_ids = ["AB_80S_CD-EF", "ÎLE__2a", "_X_", ""]
    assert apply(spark, station_name, station_ids) == [
        "Ab 80S Cd-Ef",
        "Île  2A",
        " X ",
        "",
    ]


def test_theme_hierarchy(spark):
    def extract_hierarchy(paths):
        return F.array(
            themes.extract_categories(paths),
            themes.get_themes_at_level(paths, 2),
            F.transform(paths, themes.parent),
        )

    (hierarchy,) = apply(
        spark, extract_hierarchy, [["z/a/b", "m", "z/a"]], "array<string>"
    )
    assert hierarchy == [["z", "m"], ["z/a"], ["z/a", None, "z"]]


def test_distance_from_paris_to_lille_and_antipode(spark):
    points = [[50.6292, 3.0573], [-48.8566, -177.6478]]
    distances = apply(
        spark,
        lambda point: distance_km(point[0], point[1], 48.8566, 2.3522),
        points,
        "array<double>",
    )
    assert distances == pytest.approx([203.509, 20015.114], abs=1e-3)


def test_stemmer_maps_each_word_family_to_one_distinct_stem(spark):
    word_families = [
        "chanter chante chantes chantons chantez chantent chantait chantaient chanterons chanterait chantée chantant "
        "chanteur chanteuses",
        "finir finis finit finie finissons finissaient finira",
        "manger mange mangeons mangeait",
        "diffuser diffuse diffusons diffusées",
        "appeler appelle appelons",
        "arriver arrive arrivons arrivée",
        "espérer espère espérons",
        "journal journaux",
        "bateau bateaux",
        "jeu jeux",
        "national nationale nationaux nationales",
        "culturel culturelle culturelles",
        "breton bretonne bretons",
        "sportif sportive sportives",
        "premier première premières",
        "acteur actrice actrices",
        "heureux heureuse",
        "français française françaises",
        "émission émissions",
        "été étés",
        "2026",
    ]
    stems = apply(
        spark,
        lambda words: F.array_distinct(F.transform(text.tokens(words), french.stem)),
        word_families,
    )
    assert [family_stems for family_stems in stems if len(family_stems) > 1] == []
    assert len({stem for (stem,) in stems}) == len(word_families)
