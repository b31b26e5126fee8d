"""DuckDB SQL equivalents of the exact-result queries in ``index``, using their default arguments."""

from aircheck.plans.common_sql import (
    BRAND,
    BROADCASTS_CTE,
    DOCUMENTS_CTE,
    MESSAGES_CTE,
    TITLE,
    null_if_template,
)

_NOW = "TIMESTAMPTZ '2026-03-13 12:20:00+00'"

_ON_AIR_CTE = f"""known AS (
    SELECT * FROM snapshots WHERE snapshot_time <= {_NOW}
    QUALIFY row_number() OVER (
        PARTITION BY station_id, step_id, broadcast_start ORDER BY snapshot_time DESC, seq DESC) = 1
), playing AS (
    SELECT *, {TITLE} AS title FROM known WHERE {_NOW} BETWEEN broadcast_start AND broadcast_end
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY broadcast_start DESC, step_id DESC NULLS LAST) = 1
)"""

_GEOLOCATED_STATIONS_CTE = """mapped AS (
    SELECT station_id, lat, lon FROM stations WHERE station_group = 'local' AND lat IS NOT NULL AND lon IS NOT NULL
)"""

INDEX_RETENTION = """
SELECT CAST(snapshot_time AS DATE) AS snapshot_date,
    CASE WHEN snapshot_date < DATE '2026-03-09' THEN 'dropped' ELSE 'kept' END AS action, count(*) AS rows_before,
    if(action = 'kept', count(DISTINCT (station_id, snapshot_time, step_id, broadcast_start)), 0) AS rows_after,
    if(action = 'kept', count(DISTINCT station_id), 0) AS stations_after
FROM snapshots GROUP BY snapshot_date"""

REINDEX_HISTORY = f"""WITH {DOCUMENTS_CTE}
SELECT strftime(snapshot_time, '%Y.%m.%d') AS index_day, station_brand, count(*) AS row_count,
    count({null_if_template("current_show.show_title")}) AS with_show_title,
    count({null_if_template("list_aggregate(current_track.artists, 'string_agg', ', ')")}) AS with_artist,
    count(geo_location) AS with_location, count(broadcast_end - broadcast_start) AS with_live_flag
FROM (SELECT *, {BRAND} AS station_brand FROM documents) GROUP BY index_day, station_brand"""

INDEX_OVERVIEW = f"""WITH {DOCUMENTS_CTE}, terms AS (
    SELECT 'content_type' AS facet, content_type AS term FROM documents
    UNION ALL SELECT 'station_brand', {BRAND} FROM documents
)
SELECT facet, term, count(*) AS documents,
    CAST(row_number() OVER (PARTITION BY facet ORDER BY count(*) DESC, term) AS INTEGER) AS place
FROM terms WHERE term IS NOT NULL GROUP BY facet, term QUALIFY place <= 10
UNION ALL SELECT 'total', 'all', count(*), 1 FROM documents
UNION ALL SELECT 'total', 'with_location', count(geo_location), 2 FROM documents"""

RECENT_SNAPSHOTS = f"""WITH {DOCUMENTS_CTE}
SELECT CAST(row_number() OVER (ORDER BY snapshot_time DESC, seq DESC) AS INTEGER) AS place,
    seq, station_id, snapshot_time, step_id, content_type, count(*) OVER () AS total_hits
FROM documents WHERE snapshot_time >= (SELECT max(snapshot_time) FROM snapshots) - INTERVAL 5 MINUTE
QUALIFY place <= 10"""

FILTER_DOCUMENTS = f"""WITH {DOCUMENTS_CTE}
SELECT seq, station_id, snapshot_time, step_id, current_show.show_title AS show_title,
    current_show.title AS episode_title
FROM documents
WHERE {BRAND} = 'Talvre Pays' AND content_type = 'show' AND is_local_station AND list_contains(themes, 'arvelle')"""

THEME_COVERAGE = f"""WITH {DOCUMENTS_CTE}
SELECT station_id, count(*) AS documents, count(*) FILTER (len(themes) > 0) AS documents_with_themes,
    CAST(sum(len(themes)) AS BIGINT) AS theme_occurrences, len(list_distinct(flatten(list(themes)))) AS distinct_themes
FROM documents GROUP BY station_id"""

OVERWRITE_LOSS_AUDIT = """WITH marked AS (
    SELECT station_id, snapshot_time, (step_id, broadcast_start) AS step,
        seq = max(seq) OVER (PARTITION BY station_id, snapshot_time) AS survives
    FROM snapshots
)
SELECT station_id, count(DISTINCT (snapshot_time, step)) AS documents, count(DISTINCT snapshot_time) AS survivors,
    1 - survivors / documents AS lost_share, count(DISTINCT step) AS broadcasts,
    count(DISTINCT step) - count(DISTINCT step) FILTER (survives) AS broadcasts_lost
FROM marked GROUP BY station_id"""

MONITORED_DAILY_VOLUME = f"""WITH {DOCUMENTS_CTE}, watched AS (
    SELECT station_id, network_id, count(*) OVER (PARTITION BY network_id) AS monitored_stations
    FROM stations WHERE monitored
)
SELECT network_id, CAST(snapshot_time AS DATE) AS snapshot_date, count(*) AS documents,
    count(DISTINCT (station_id, snapshot_time)) AS polls, count(DISTINCT station_id) AS active_stations,
    monitored_stations
FROM documents JOIN watched USING (station_id) GROUP BY ALL"""

STATION_OUTAGES = """WITH gaps AS (
    SELECT *, epoch_us(snapshot_time) - epoch_us(lag(snapshot_time) OVER in_order) > 900000000 AS after_gap
    FROM (SELECT DISTINCT station_id, snapshot_time FROM snapshots)
    WINDOW in_order AS (PARTITION BY station_id ORDER BY snapshot_time)
), runs AS (
    SELECT station_id, min(snapshot_time) AS run_start, max(snapshot_time) AS run_end, count(*) AS polls
    FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY station_id ORDER BY snapshot_time) AS run FROM gaps)
    GROUP BY station_id, run
)
SELECT *, lead(run_start) OVER (PARTITION BY station_id ORDER BY run_start) AS back_at,
    (epoch_us(back_at) - epoch_us(run_end)) / 1e6 AS outage_s
FROM runs"""

DASHBOARD_REFRESH = f"""WITH {DOCUMENTS_CTE}, shown AS (
    SELECT *, (station_id, step_id, broadcast_start) AS step FROM documents
    WHERE snapshot_time BETWEEN {_NOW} - INTERVAL 15 MINUTE AND {_NOW}
), labelled AS (
    SELECT 'station' AS panel, station_id AS label, step FROM shown
    UNION ALL SELECT 'content', content_type, step FROM shown
    UNION ALL SELECT 'theme', unnest(list_distinct(themes)), step FROM shown
    UNION ALL SELECT 'map', station_id, step FROM shown WHERE is_local_station AND geo_location IS NOT NULL
    UNION ALL SELECT 'timeline', strftime(snapshot_time, '%H:%M'), step FROM shown
)
SELECT panel, label, count(*) AS documents, count(DISTINCT step) AS broadcasts FROM labelled GROUP BY ALL"""

NOW_PLAYING = f"""WITH {_ON_AIR_CTE}
SELECT station_id, station_name, step_id, content_type, title, current_show.show_title AS show_title,
    array_to_string(themes, '|') AS themes, broadcast_start, broadcast_end
FROM playing"""

MUSIC_NOW = f"""WITH {_ON_AIR_CTE}
SELECT station_id, step_id, current_track.title AS track_title,
    list_aggregate(current_track.artists, 'string_agg', ', ') AS artist, current_track.album AS album, broadcast_end
FROM playing WHERE content_type = 'music' AND {BRAND} = 'Zimbre'"""

THEME_PULSE = f"""WITH {_ON_AIR_CTE}, paths AS (
    SELECT station_id, string_split(unnest(themes), '/') AS segments FROM playing
), cut AS (
    SELECT DISTINCT station_id, CAST(level AS INTEGER) AS level, array_to_string(segments[:level], '/') AS theme
    FROM (SELECT *, generate_subscripts(segments, 1) AS level FROM paths) WHERE level <= 3
)
SELECT level, theme, count(*) AS stations, count(*) / any_value(total) AS share
FROM cut JOIN (SELECT level, count(DISTINCT station_id) AS total FROM cut GROUP BY level) USING (level)
GROUP BY level, theme"""

LOCAL_STATION_MAP = f"""WITH {_ON_AIR_CTE}, {_GEOLOCATED_STATIONS_CTE}
SELECT station_id, lat, lon, seq IS NOT NULL AS on_air, content_type, title, broadcast_end
FROM mapped LEFT JOIN playing USING (station_id)"""

STATIONS_WITHIN_RADIUS = f"""WITH {_GEOLOCATED_STATIONS_CTE}, measured AS (
    SELECT *, 2 * 6371.0088 * asin(sqrt(
        sin(radians(lat - 47) / 2) ^ 2 + cos(radians(47)) * cos(radians(lat)) * sin(radians(lon - 2) / 2) ^ 2
    )) AS distance_km
    FROM mapped
)
SELECT station_id, lat, lon, distance_km,
    count(DISTINCT (step_id, broadcast_start)) FILTER (seq IS NOT NULL) AS broadcasts, max(snapshot_time) AS last_seen
FROM measured LEFT JOIN snapshots USING (station_id) WHERE distance_km <= 200 GROUP BY ALL"""

GRID_RANGE_LOOKUP = f"""WITH {BROADCASTS_CTE}, asked AS (
    SELECT request_id, station_id, coalesce(range_start, range_end - INTERVAL 1 HOUR) AS low, range_end AS high
    FROM grid_requests
)
SELECT request_id, seq, station_id, step_id, content_type, broadcast_start, broadcast_end
FROM asked JOIN broadcasts USING (station_id)
WHERE low <= high AND high < low + INTERVAL 24 HOUR AND duration_s IS NOT NULL
    AND broadcast_start <= high AND broadcast_end >= low"""

LIVE_INDEX_QUERIES = f"""WITH {MESSAGES_CTE}, indexed AS (
    SELECT station_id || '_' || (doc ->> 'snapshot_time') AS id, date_trunc('millisecond', snapshot_time) AS polled,
        {null_if_template("content_type")} AS kind, {BRAND} AS brand, json_type(doc, '$.geo_location') = 'OBJECT' AS is_located
    FROM messages QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_offset DESC) = 1
), facets AS (
    SELECT 'content_type' AS question, kind AS term FROM indexed
    UNION ALL SELECT 'station_brand', {null_if_template("brand")} FROM indexed
), hits AS (
    SELECT 'recent' AS question, 10 AS size, id, polled FROM indexed
    WHERE polled >= (SELECT max(polled) FROM indexed) - INTERVAL 5 MINUTE
    UNION ALL SELECT 'brand_filter', 1, id, polled FROM indexed WHERE brand = 'Talvre Pays'
)
SELECT 'count' AS question, 1 AS place, 'all' AS term, count(*) AS documents FROM indexed
UNION ALL SELECT 'count', 2, 'with_location', count(*) FILTER (is_located) FROM indexed
UNION ALL SELECT question, (row_number() OVER (PARTITION BY question ORDER BY count(*) DESC, term))::INT AS place,
    term, count(*) FROM facets WHERE term IS NOT NULL GROUP BY question, term QUALIFY place <= 10
UNION ALL SELECT question, (row_number() OVER (PARTITION BY question ORDER BY polled DESC, id))::INT AS place,
    id, count(*) OVER (PARTITION BY question) FROM hits QUALIFY place <= size"""
