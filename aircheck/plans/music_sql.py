"""DuckDB SQL equivalents of the exact-result queries in ``music``."""

from aircheck.plans.common_sql import BROADCASTS_CTE

_PLAYS_CTE = f"""{BROADCASTS_CTE}, plays AS (
    SELECT station_id, date_trunc('hour', broadcast_start) AS hour_start, duration_s, current_track.id AS track_id,
        [name FOR name IN list_distinct(current_track.artists) IF name <> ''] AS artists
    FROM broadcasts WHERE content_type = 'music'
), credits AS (
    SELECT *, unnest(artists) AS artist FROM plays
)"""

ARTIST_AIRPLAY = f"""WITH {_PLAYS_CTE}, totals AS (
    SELECT station_id, artist, count(*) AS plays, CAST(coalesce(sum(duration_s), 0) AS BIGINT) AS airtime_s,
        count(DISTINCT track_id) AS tracks
    FROM credits GROUP BY ALL
)
SELECT station_id,
    CAST(row_number() OVER (PARTITION BY station_id ORDER BY plays DESC, airtime_s DESC, artist) AS INTEGER) AS place,
    artist, plays, airtime_s, tracks
FROM totals QUALIFY place <= 10"""

MUSIC_DIVERSITY = f"""WITH {_PLAYS_CTE}
SELECT station_id, hour_start, count(*) AS plays, len(list_distinct(flatten(list(artists)))) AS unique_artists,
    count(DISTINCT track_id) AS unique_tracks, unique_artists / count(*) AS artists_per_play
FROM plays WHERE hour_start IS NOT NULL GROUP BY station_id, hour_start"""

RELATED_ARTISTS = f"""WITH {_PLAYS_CTE}, slots AS (
    SELECT *, count(*) OVER (PARTITION BY artist) AS size
    FROM (SELECT DISTINCT artist, station_id, hour_start FROM credits WHERE hour_start IS NOT NULL)
), pairs AS (
    SELECT a.artist, b.artist AS related_artist, count(*) AS shared_slots,
        count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM slots a JOIN slots b USING (station_id, hour_start) WHERE a.artist <> b.artist
    GROUP BY a.artist, b.artist, a.size, b.size HAVING count(*) >= 2
)
SELECT artist, CAST(row_number() OVER (PARTITION BY artist ORDER BY jaccard DESC, related_artist) AS INTEGER) AS place,
    related_artist, shared_slots, jaccard
FROM pairs QUALIFY place <= 5"""
