"""DuckDB reference SQL for the ``collection`` queries."""

from aircheck.plans.common_sql import (
    BRAND,
    DURATION,
    json_object,
    parse_name_list,
    concat_theme_paths,
)

_STEPS_CTE = f"""parsed AS (
    SELECT DISTINCT ON (response_id) *, {json_object("body")} AS doc FROM grid_responses
), responses AS (
    SELECT *, CASE WHEN http_status < 400 AND NOT json_exists(doc, '$.errors')
        THEN json_extract(doc, '$.data.grid[*]') ELSE [] END AS grid
    FROM parsed
), elements AS (
    SELECT *, coalesce(json_type(step), 'NULL') = 'NULL' AS is_null,
        coalesce(json_exists(step, '$.diffusion') AND len(json_keys(step, '$.diffusion')) = 0, false) AS is_empty_show
    FROM (
        SELECT response_id, network_id, cycle_id, station_id, fetched_at, unnest(grid) AS step,
            CAST(generate_subscripts(grid, 1) - 1 AS INTEGER) AS step_pos
        FROM responses)
), steps AS (
    SELECT *, CASE WHEN json_exists(step, '$.id') THEN step ->> 'id' ELSE '' END AS step_id,
        CASE WHEN json_exists(step, '$.diffusion') THEN 'show'
            WHEN json_exists(step, '$.track') THEN 'music' ELSE 'blank' END AS content_type,
        to_timestamp(nullif(CAST(step ->> 'start' AS BIGINT), 0)) AS broadcast_start,
        to_timestamp(nullif(CAST(step ->> 'end' AS BIGINT), 0)) AS broadcast_end,
        CASE WHEN json_exists(step, '$.title') THEN step ->> 'title' ELSE 'Unknown' END AS own_title
    FROM elements WHERE NOT is_null AND NOT is_empty_show
)"""

_STATION_NAME = r"""array_to_string([
    upper(run[1]) || run[2:] FOR run IN regexp_extract_all(lower(replace(station_id, '_', ' ')), '\pL+|\PL+')], '')"""

COLLECT_SNAPSHOTS = f"""WITH {_STEPS_CTE}
SELECT response_id, step_pos, station_id, {_STATION_NAME} AS station_name, fetched_at AS snapshot_time, step_id,
    content_type, broadcast_start, broadcast_end, CASE WHEN content_type = 'blank' THEN own_title END AS blank_title,
    station_group IS NOT NULL AS is_local_station, lat, lon,
    coalesce(fetched_at BETWEEN broadcast_start AND broadcast_end, false) AS is_current
FROM steps LEFT JOIN (SELECT * FROM stations WHERE station_group = 'local') USING (station_id)"""

RESPONSES_TO_BRAND_AIRTIME = f"""WITH {_STEPS_CTE}, aired AS (
    SELECT station_id, content_type, {BRAND} AS station_brand, {DURATION} AS duration_s FROM steps
    QUALIFY row_number() OVER (
        PARTITION BY station_id, step_id, broadcast_start
        ORDER BY fetched_at DESC, response_id DESC, step_pos DESC) = 1
)
SELECT station_brand, content_type, count(DISTINCT station_id) AS stations, count(*) AS broadcasts,
    CAST(coalesce(sum(duration_s), 0) AS BIGINT) AS airtime_s, avg(duration_s) AS mean_duration_s
FROM aired GROUP BY ALL"""

EXPORT_STATION_SAMPLES = f"""WITH {_STEPS_CTE}
SELECT station_id,
    CAST(row_number() OVER (PARTITION BY station_id ORDER BY fetched_at, response_id, step_pos) AS INTEGER)
        AS sample_no,
    fetched_at AS snapshot_time, step_id, content_type,
    CASE content_type WHEN 'show' THEN step ->> '$.diffusion.title' WHEN 'music' THEN step ->> '$.track.title'
        ELSE own_title END AS title
FROM steps QUALIFY sample_no <= 2"""

CLASSIFY_RESPONSES = f"""WITH {_STEPS_CTE}, judged AS (
    SELECT *, CASE WHEN http_status IS NULL THEN 'transport' WHEN http_status >= 400 THEN 'http'
        WHEN doc IS NULL THEN 'bad_json' WHEN json_exists(doc, '$.errors') THEN 'errors'
        WHEN 'NULL' IN (json_type(doc, '$.data'), json_type(doc, '$.data.grid')) THEN 'null_data' END AS reason
    FROM responses
)
SELECT response_id, station_id,
    CASE WHEN reason IS NOT NULL THEN 'failed' WHEN len(grid) = 0 THEN 'empty' ELSE 'ok' END AS outcome,
    reason, CAST(len(grid) AS INTEGER) AS grid_length
FROM judged"""

NORMALIZE_SHOW_STEPS = f"""WITH {_STEPS_CTE}
SELECT response_id, step_pos, d ->> 'id' AS episode_id, d ->> 'title' AS title, d ->> 'standFirst' AS description,
    d ->> 'url' AS url, d ->> 'published_date' AS published_date,
    d ->> '$.show.id' AS show_id, d ->> '$.show.title' AS show_title, {concat_theme_paths("d")} AS themes,
    coalesce(len(json_keys(d, '$.podcastEpisode')) > 0, false) AS has_podcast,
    d ->> '$.podcastEpisode.id' AS podcast_id, d ->> '$.podcastEpisode.url' AS audio_url,
    d ->> '$.podcastEpisode.playerUrl' AS player_url,
    CAST(d ->> '$.podcastEpisode.duration' AS BIGINT) AS podcast_duration_s
FROM (SELECT *, step -> 'diffusion' AS d FROM steps WHERE content_type = 'show')"""

NORMALIZE_TRACK_STEPS = f"""WITH {_STEPS_CTE}
SELECT response_id, step_pos, station_id, step ->> '$.track.id' AS track_id, step ->> '$.track.title' AS title,
    step ->> '$.track.albumTitle' AS album, array_to_string(names, '|') AS artists,
    CAST(len(names) AS INTEGER) AS artist_count
FROM (SELECT *, {parse_name_list("step -> '$.track.mainArtists'")} AS names FROM steps WHERE content_type = 'music')"""

COLLECTION_CYCLE_STATS = f"""WITH {_STEPS_CTE}, cycles AS (
    SELECT network_id, cycle_id, min(fetched_at) AS started_at, max(fetched_at) AS finished_at,
        count(DISTINCT station_id) AS stations_polled, count(DISTINCT station_id) FILTER (kept > 0) AS stations_ok,
        CAST(coalesce(sum(kept), 0) AS BIGINT) AS documents, count(*) FILTER (http_status < 400) AS requests
    FROM responses LEFT JOIN (SELECT response_id, count(*) AS kept FROM steps GROUP BY ALL) USING (response_id)
    GROUP BY ALL
)
SELECT *, CAST(sum(requests) OVER (PARTITION BY network_id ORDER BY started_at, cycle_id) AS BIGINT) AS total_requests
FROM cycles"""

STEP_QUALITY_REPORT = f"""WITH {_STEPS_CTE}
SELECT e.station_id, count(*) AS elements, count(*) FILTER (e.is_null) AS null_steps,
    count(*) FILTER (e.is_empty_show) AS empty_shows, count(content_type) AS kept,
    count(content_type) FILTER (coalesce(step_id, '') = '') AS no_id,
    count(content_type) FILTER (broadcast_start IS NULL OR broadcast_end IS NULL) AS no_bound,
    count(*) FILTER (content_type = 'blank' AND NOT json_exists(e.step, '$.title')) AS untitled_blanks
FROM elements e LEFT JOIN steps USING (response_id, step_pos) GROUP BY ALL"""

SILENT_STATIONS = f"""WITH {_STEPS_CTE}
SELECT network_id, cycle_id, station_id, count(response_id) AS responses
FROM (SELECT DISTINCT network_id, cycle_id FROM responses)
JOIN (SELECT network_id, station_id FROM stations WHERE monitored) USING (network_id)
ANTI JOIN steps USING (network_id, cycle_id, station_id)
LEFT JOIN responses USING (network_id, cycle_id, station_id)
GROUP BY ALL"""

STATION_POLL_HEALTH = f"""WITH {_STEPS_CTE}
SELECT station_id, count(*) AS polls, count(*) FILTER (http_status = 400) AS bad_requests,
    count(*) FILTER (len(grid) > 0) AS productive, productive / polls AS productive_share,
    max(fetched_at) FILTER (len(grid) > 0) AS last_productive_at, bad_requests = polls AS is_invalid, monitored
FROM responses LEFT JOIN stations USING (station_id) GROUP BY station_id, monitored"""

API_QUOTA_USAGE = """
SELECT network_id, CAST(fetched_at AS DATE) AS fetch_date, count(*) AS attempts, count(DISTINCT cycle_id) AS cycles,
    count(*) FILTER (http_status < 400) AS requests, count(*) FILTER (http_status = 429) AS throttled,
    min(fetched_at) FILTER (http_status = 429) AS first_throttled_at,
    requests / 1000 AS quota_share, requests / cycles * 288 AS projected_requests
FROM (SELECT DISTINCT ON (response_id) * FROM grid_responses) GROUP BY network_id, fetch_date"""

STATION_DIRECTORY = f"""WITH known AS (
    SELECT station_id, station_group, lat, lon, last_polled_at FROM stations
    FULL JOIN (SELECT station_id, max(fetched_at) AS last_polled_at FROM grid_responses GROUP BY ALL) USING (station_id)
)
SELECT station_id, station_group IS NOT NULL AS listed, station_group, {_STATION_NAME} AS station_name,
    {BRAND} AS station_brand, station_group IS NOT DISTINCT FROM 'local' AS is_local_station,
    CASE WHEN is_local_station THEN lat END AS lat, CASE WHEN is_local_station THEN lon END AS lon, last_polled_at
FROM known"""

POLL_INTERVAL_SAVINGS = """WITH marked AS (
    SELECT station_id, snapshot_time, (step_id, broadcast_start) AS step,
        snapshot_time = min(snapshot_time) OVER (PARTITION BY station_id, epoch_us(snapshot_time) // 900000000) AS kept
    FROM snapshots
)
SELECT station_id, count(DISTINCT snapshot_time) AS polls, count(DISTINCT snapshot_time) FILTER (kept) AS polls_kept,
    1 - polls_kept / polls AS saved_share, count(DISTINCT step) AS broadcasts,
    count(DISTINCT step) - count(DISTINCT step) FILTER (kept) AS broadcasts_missed
FROM marked GROUP BY station_id"""

REQUEST_CACHE_SAVINGS = """WITH RECURSIVE polls AS (
    SELECT station_id, snapshot_time, greatest(snapshot_time, max(broadcast_end) FILTER (is_current)) AS valid_until,
        max(broadcast_start) AS newest_start
    FROM snapshots GROUP BY station_id, snapshot_time
), expiries AS MATERIALIZED (
    SELECT p.station_id, p.snapshot_time, q.snapshot_time AS next_fetch
    FROM polls p ASOF JOIN polls q ON p.station_id = q.station_id AND p.valid_until < q.snapshot_time
), fetches AS (
    SELECT station_id, min(snapshot_time) AS snapshot_time FROM polls GROUP BY station_id
    UNION ALL SELECT station_id, next_fetch FROM fetches JOIN expiries USING (station_id, snapshot_time)
), judged AS (
    SELECT p.station_id, p.snapshot_time > c.snapshot_time AS is_cacheable, p.newest_start > c.newest_start AS has_news
    FROM polls p ASOF JOIN (FROM polls SEMI JOIN fetches USING (station_id, snapshot_time)) c
        ON p.station_id = c.station_id AND p.snapshot_time >= c.snapshot_time
)
SELECT station_id, count(*) AS polls, count(*) FILTER (is_cacheable) AS cacheable_polls,
    count(*) FILTER (is_cacheable AND has_news) AS stale_polls, cacheable_polls / count(*) AS saved_share
FROM judged GROUP BY station_id"""

POLLING_PLAN = f"""WITH {_STEPS_CTE}, barren AS (
    SELECT station_id FROM responses GROUP BY station_id HAVING max(len(grid)) = 0
), counted AS (
    SELECT *, count(*) FILTER (worth_polling) OVER (PARTITION BY network_id) AS kept_stations
    FROM (SELECT network_id, station_id, station_id NOT IN (FROM barren) AS worth_polling FROM stations WHERE monitored)
)
SELECT *, CASE WHEN worth_polling THEN 60 * ((kept_stations * 1440 + 999) // 1000) END AS interval_s,
    coalesce(86400 / interval_s, 0) AS daily_requests
FROM counted"""
