"""DuckDB SQL equivalents of the queries in ``enrichment``."""

from aircheck.plans.common_sql import (
    DOCUMENTS_CTE,
    MESSAGES_CTE,
    parse_name_list,
    null_if_template,
)

ENRICH_SHOW_FIELDS = f"""WITH {MESSAGES_CTE}
SELECT msg_offset, {null_if_template("doc ->> '$.current_show.show_title'")} AS show_title,
    {null_if_template("doc ->> '$.current_show.title'")} AS episode_title,
    {null_if_template("doc ->> '$.current_show.url'")} AS show_url,
    {null_if_template("doc ->> '$.current_show.description'")} AS description,
    doc ->> '$.current_show.title' AS nested_title,
    coalesce('true' IN (doc ->> 'has_podcast', doc ->> '$.current_show.has_podcast'), false) AS has_podcast
FROM messages WHERE json_type(doc, '$.current_show') = 'OBJECT'"""

ENRICH_TRACK_FIELDS = f"""WITH {MESSAGES_CTE}, tracks AS (
    SELECT msg_offset, doc -> 'current_track' AS track, {parse_name_list("doc -> '$.current_track.artists'")} AS names
    FROM messages WHERE json_type(doc, '$.current_track') = 'OBJECT'
), flat AS (
    SELECT *, TRY_CAST(track ->> 'year' AS DOUBLE) AS number,
        coalesce(track ->> 'musical_group_name',
            CASE WHEN len(names) > 0 THEN array_to_string(names, ', ') END) AS credit
    FROM tracks
)
SELECT msg_offset, {null_if_template("track ->> 'title'")} AS track_title, {null_if_template("credit")} AS artist,
    {null_if_template("coalesce(track ->> 'album_title', track ->> 'album')")} AS album,
    CASE WHEN number = floor(number)
        AND (json_type(track, '$.year') <> 'VARCHAR' OR regexp_full_match(track ->> 'year', '[0-9]{{1,4}}'))
        THEN TRY_CAST(number AS INTEGER) END AS release_year,
    {null_if_template("track ->> 'label'")} AS music_label
FROM flat"""

ENRICH_DERIVED_FIELDS = f"""WITH {MESSAGES_CTE}
SELECT msg_offset, date_trunc('millisecond', snapshot_time) AS snapshot_ts,
    date_trunc('millisecond', broadcast_start) AS broadcast_start_time,
    date_trunc('millisecond', broadcast_end) AS broadcast_end_time,
    CASE WHEN broadcast_start IS NOT NULL AND broadcast_end IS NOT NULL
        THEN received_at BETWEEN broadcast_start_time AND broadcast_end_time END AS is_currently_live,
    CAST(doc ->> '$.geo_location.lat' AS DOUBLE) AS lat, CAST(doc ->> '$.geo_location.lon' AS DOUBLE) AS lon,
    CAST(len(themes) AS INTEGER) AS theme_count,
    array_to_string([head FOR head, i IN heads IF list_position(heads, head) = i], '|') AS theme_categories
FROM (SELECT *, [split_part(theme, '/', 1) FOR theme IN themes] AS heads FROM messages)"""

MESSAGE_REJECTS = f"""WITH {MESSAGES_CTE}
SELECT DISTINCT msg_offset,
    CASE WHEN coalesce(msg_value, '') = '' THEN 'empty' WHEN doc IS NULL THEN 'not_object'
        WHEN station_id IS NULL THEN 'no_station' ELSE 'bad_time' END AS reason,
    msg_key, msg_value, received_at
FROM deliveries WHERE station_id IS NULL OR snapshot_time IS NULL"""

MERGE_STEP_DOCUMENTS = f"""WITH {DOCUMENTS_CTE}, {MESSAGES_CTE}, writes AS (
    SELECT station_id, snapshot_time, step_id, broadcast_start, content_type, broadcast_end, has_podcast,
        NULL AS msg_offset
    FROM documents
    UNION ALL
    SELECT station_id, snapshot_time, step_id, broadcast_start, content_type, broadcast_end,
        CAST(doc ->> 'has_podcast' AS BOOLEAN), msg_offset
    FROM messages
)
SELECT station_id, snapshot_time, step_id, broadcast_start, CAST(snapshot_time AS DATE) AS snapshot_date,
    content_type, broadcast_end, has_podcast,
    CASE count(msg_offset) OVER same_key WHEN 0 THEN 'kept' WHEN count(*) OVER same_key THEN 'inserted'
        ELSE 'updated' END AS action
FROM writes
WINDOW same_key AS (PARTITION BY station_id, snapshot_time, step_id, broadcast_start)
QUALIFY row_number() OVER (same_key ORDER BY msg_offset DESC NULLS LAST) = 1"""

UNION_DOCUMENT_SOURCES = f"""WITH {MESSAGES_CTE}
SELECT 'stored' AS source, CAST(snapshot_time AS DATE) AS snapshot_date, count(*) AS row_count,
    count(geo_location) AS with_location, count(current_show) AS with_show, count(current_track) AS with_track,
    count(themes) AS with_themes, 0 AS with_label
FROM snapshots GROUP BY snapshot_date
UNION ALL
SELECT 'topic', CAST(snapshot_time AS DATE) AS snapshot_date, count(*), count(doc ->> 'geo_location'),
    count(doc ->> 'current_show'), count(doc ->> 'current_track'), count(themes),
    count(doc ->> '$.current_track.label')
FROM valid_deliveries GROUP BY snapshot_date"""

TOPIC_THROUGHPUT = """WITH sized AS (
    SELECT msg_offset, msg_key, received_at, coalesce(strlen(msg_value), 0) AS size, count(*) AS copies
    FROM topic_messages GROUP BY ALL
)
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS messages,
    CAST(sum(copies) - count(*) AS BIGINT) AS redeliveries, count(DISTINCT msg_key) AS distinct_keys,
    CAST(sum(size) AS BIGINT) AS total_bytes, avg(size) AS mean_bytes, max(size) AS max_bytes
FROM sized GROUP BY hour_start"""
