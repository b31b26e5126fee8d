"""DuckDB SQL equivalents of the exact (non-approximate) queries in ``schedule``."""

from aircheck.plans.common_sql import (
    BRAND,
    BROADCASTS_CTE,
    CATALOG_RESPONSES_CTE,
    DURATION,
    TITLE,
)

TRANSITIONS_CTE = """transitions AS (
    SELECT *, lead(content_type) OVER in_order AS next_type, lead(broadcast_start) OVER in_order AS next_start
    FROM broadcasts WHERE broadcast_start IS NOT NULL
    WINDOW in_order AS (PARTITION BY station_id ORDER BY broadcast_start, step_id NULLS FIRST)
    QUALIFY next_start <= broadcast_start + INTERVAL 2 HOUR
)"""

COUNT_AND_DURATION_AGGS = """count(*) AS broadcasts, count(*) FILTER (content_type = 'show') AS shows,
    count(duration_s) AS timed, CAST(coalesce(sum(duration_s), 0) AS BIGINT) AS airtime_s,
    avg(duration_s) AS mean_duration_s, avg(duration_s) FILTER (content_type = 'show') AS mean_show_duration_s"""

MUSIC_TALK_AGGS = """count(*) FILTER (content_type = 'music') AS tracks,
    count(*) FILTER (content_type = 'show') AS shows,
    count(*) FILTER (content_type = 'blank') AS blanks,
    CAST(coalesce(sum(duration_s) FILTER (content_type = 'music'), 0) AS BIGINT) AS music_s,
    CAST(coalesce(sum(duration_s) FILTER (content_type = 'show'), 0) AS BIGINT) AS talk_s"""

MUSIC_TALK_RATIO_EXPRS = "tracks / nullif(shows, 0) AS count_ratio, music_s / nullif(talk_s, 0) AS airtime_ratio"

DISTINCT_BROADCASTS = f"""
SELECT station_id, step_id, broadcast_start, seq, content_type, {TITLE} AS title, broadcast_end,
    {DURATION} AS duration_s, has_podcast, min(snapshot_time) OVER same_step AS first_seen,
    snapshot_time AS last_seen, count(DISTINCT snapshot_time) OVER same_step AS polls
FROM snapshots WINDOW same_step AS (PARTITION BY station_id, step_id, broadcast_start)
QUALIFY row_number() OVER (same_step ORDER BY snapshot_time DESC, seq DESC) = 1"""

INCREMENTAL_BROADCAST_LOAD = """WITH candidates AS (
    SELECT station_id, step_id, broadcast_start, CAST(received_at AS DATE) AS load_date,
        max((snapshot_time, seq)) AS offered
    FROM snapshots GROUP BY ALL
), compared AS (
    SELECT *, max(offered) OVER (
        PARTITION BY station_id, step_id, broadcast_start ORDER BY load_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS held
    FROM candidates
)
SELECT load_date, count(*) FILTER (held IS NULL) AS inserted, count(*) FILTER (offered > held) AS updated,
    count(*) FILTER (offered <= held) AS stale, CAST(sum(inserted) OVER (ORDER BY load_date) AS BIGINT) AS stored
FROM compared GROUP BY load_date"""

BROADCAST_METRICS = f"WITH {BROADCASTS_CTE} SELECT station_id, {COUNT_AND_DURATION_AGGS} FROM broadcasts GROUP BY station_id"

STATION_CONTENT_DISTRIBUTION = f"""WITH {BROADCASTS_CTE}
SELECT 'detail' AS level, station_id, content_type, count(*) AS broadcasts,
    count(*) / sum(count(*)) OVER (PARTITION BY station_id) AS share
FROM broadcasts GROUP BY station_id, content_type
UNION ALL SELECT 'station', station_id, NULL, count(*), count(*) / sum(count(*)) OVER ()
    FROM broadcasts GROUP BY station_id
UNION ALL SELECT 'total', NULL, NULL, count(*), 1 FROM broadcasts"""

SCHEDULE_HISTOGRAM = f"""WITH {BROADCASTS_CTE}, hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(broadcast_start)), max(broadcast_start), INTERVAL 1 HOUR))
        AS hour_start
    FROM broadcasts
)
SELECT hour_start, count(seq) AS broadcasts, count(*) FILTER (content_type = 'show') AS shows,
    count(*) FILTER (content_type = 'music') AS tracks, count(*) FILTER (content_type = 'blank') AS blanks
FROM hours LEFT JOIN broadcasts ON hour_start = date_trunc('hour', broadcast_start) GROUP BY hour_start"""

HOURLY_AIRTIME = f"""WITH {BROADCASTS_CTE}, spread AS (
    SELECT *, unnest(range(date_trunc('hour', broadcast_start), broadcast_end, INTERVAL 1 HOUR)) AS hour_start
    FROM (SELECT *, {BRAND} AS station_brand FROM broadcasts WHERE duration_s > 0)
)
SELECT hour_start, station_brand, content_type,
    CAST(sum(epoch(least(broadcast_end, hour_start + INTERVAL 1 HOUR)) - epoch(greatest(broadcast_start, hour_start)))
        AS BIGINT) AS airtime_s,
    count(*) AS broadcasts
FROM spread GROUP BY ALL"""

MUSIC_TALK_RATIO = f"""WITH {BROADCASTS_CTE}
SELECT station_id, {MUSIC_TALK_AGGS},
    CAST(coalesce(sum(duration_s) FILTER (content_type = 'blank'), 0) AS BIGINT) AS blank_s, {MUSIC_TALK_RATIO_EXPRS}
FROM broadcasts GROUP BY station_id"""

GEO_DISTRIBUTION = f"""WITH {BROADCASTS_CTE}, totals AS (
    SELECT station_id, geo_location.lat AS lat, geo_location.lon AS lon, content_type, count(*) AS broadcasts,
        CAST(coalesce(sum(duration_s), 0) AS BIGINT) AS airtime_s
    FROM broadcasts WHERE is_local_station AND lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL
)
SELECT *, airtime_s / nullif(sum(airtime_s) OVER (PARTITION BY station_id), 0) AS airtime_share FROM totals"""

PODCAST_AVAILABILITY = f"""WITH {BROADCASTS_CTE}
SELECT station_id, current_show.show_id AS show_id, count(*) AS shows, count(*) FILTER (has_podcast) AS with_podcast,
    with_podcast / shows AS podcast_share, avg(podcast_episode.duration) FILTER (has_podcast) AS mean_episode_s
FROM broadcasts WHERE content_type = 'show' GROUP BY station_id, show_id"""

ACTIVITY_ANOMALIES = f"""WITH {BROADCASTS_CTE}, active AS (
    SELECT station_id, CAST(broadcast_start AS DATE) AS broadcast_date, count(*) AS aired
    FROM broadcasts WHERE broadcast_start IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT station_id,
        CAST(unnest(generate_series(min(broadcast_date), max(broadcast_date), INTERVAL 1 DAY)) AS DATE)
            AS broadcast_date
    FROM active GROUP BY station_id
), judged AS (
    SELECT station_id, broadcast_date, coalesce(aired, 0) AS broadcasts,
        avg(coalesce(aired, 0)) OVER week AS baseline_mean, stddev_samp(coalesce(aired, 0)) OVER week AS baseline_sd
    FROM calendar LEFT JOIN active USING (station_id, broadcast_date)
    WINDOW week AS (PARTITION BY station_id ORDER BY broadcast_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER week = 7
)
SELECT *, (broadcasts - baseline_mean) / nullif(baseline_sd, 0) AS z_score
FROM judged WHERE abs(broadcasts - baseline_mean) > 3 * baseline_sd + 1e-9"""

NEXT_CONTENT_ODDS = f"""WITH {BROADCASTS_CTE}, {TRANSITIONS_CTE}
SELECT station_id, content_type, next_type, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY station_id, content_type) AS probability
FROM transitions GROUP BY station_id, content_type, next_type"""

SLOT_SHOW_FORECAST = f"""WITH {BROADCASTS_CTE}, starts AS (
    SELECT station_id, isodow(broadcast_start) >= 6 AS is_weekend, current_show.show_id AS show_id,
        CAST(hour(broadcast_start) * 60 + minute(broadcast_start) // 15 * 15 AS INTEGER) AS slot_minute,
        CAST(broadcast_start AS DATE) AS day
    FROM broadcasts WHERE broadcast_start IS NOT NULL AND show_id IS NOT NULL
), counted AS (
    SELECT station_id, is_weekend, slot_minute, show_id,
        count(DISTINCT day) OVER (PARTITION BY station_id, is_weekend, slot_minute, show_id) AS show_days,
        count(DISTINCT day) OVER (PARTITION BY station_id, is_weekend, slot_minute) AS slot_days
    FROM starts
)
SELECT *, show_days / slot_days AS confidence FROM counted
QUALIFY row_number() OVER (PARTITION BY station_id, is_weekend, slot_minute ORDER BY show_days DESC, show_id) = 1"""

SCHEDULE_GAPS = f"""WITH {BROADCASTS_CTE}, measured AS (
    SELECT *, CAST(epoch(lead(broadcast_start) OVER in_order) - epoch(broadcast_end) AS BIGINT) AS gap
    FROM broadcasts WHERE broadcast_start IS NOT NULL
    WINDOW in_order AS (PARTITION BY station_id ORDER BY broadcast_start, step_id NULLS FIRST)
    QUALIFY gap IS NOT NULL AND duration_s >= 0
)
SELECT station_id, CAST(broadcast_start AS DATE) AS broadcast_date, count(*) AS handovers,
    count(*) FILTER (gap > 1) AS gaps, CAST(coalesce(sum(gap) FILTER (gap > 1), 0) AS BIGINT) AS gap_s,
    count(*) FILTER (gap < 0) AS "overlaps", CAST(coalesce(sum(-gap) FILTER (gap < 0), 0) AS BIGINT) AS overrun_s
FROM measured GROUP BY station_id, broadcast_date"""

WEEKLY_SHOW_REPORT = f"""WITH {BROADCASTS_CTE}, {CATALOG_RESPONSES_CTE}, listed AS (
    SELECT doc ->> '$.data.showByUrl.id' AS listed_id, doc ->> '$.data.showByUrl.title' AS catalog_title,
        doc ->> '$.data.showByUrl.podcast.rss' AS rss_url
    FROM answers WHERE query_name = 'showByUrl'
    QUALIFY row_number() OVER (PARTITION BY listed_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT CAST(date_trunc('week', broadcast_start) AS DATE) AS week_start, current_show.show_id AS show_id, catalog_title,
    rss_url, count(*) AS broadcasts, count(DISTINCT station_id) AS stations,
    count(DISTINCT current_show.id) AS episodes, CAST(coalesce(sum(duration_s), 0) AS BIGINT) AS airtime_s,
    avg(has_podcast::INT) AS podcast_share
FROM broadcasts LEFT JOIN listed ON listed_id = current_show.show_id
WHERE broadcast_start IS NOT NULL AND current_show.show_id IS NOT NULL GROUP BY ALL"""
