"""DuckDB SQL for the expected output of the ``streams`` jobs after all input has been processed."""

from aircheck.plans.common_sql import (
    BRAND,
    DURATION,
    MESSAGES_CTE,
    TITLE,
    null_if_template,
)
from aircheck.plans.schedule_sql import (
    COUNT_AND_DURATION_AGGS,
    MUSIC_TALK_AGGS,
    MUSIC_TALK_RATIO_EXPRS,
)

_WINDOW_START = (
    "to_timestamp(epoch_us(snapshot_time) // 300000000 * 300) AS window_start"
)
_IS_ON_TIME = "received_at <= snapshot_time + INTERVAL 600 SECOND"

ON_TIME_CTE = f"on_time AS (SELECT *, {_WINDOW_START}, {DURATION} AS duration_s FROM snapshots WHERE {_IS_ON_TIME})"


def _window_steps_cte(condition: str) -> str:
    return f"""{ON_TIME_CTE}, steps AS (
    SELECT * FROM on_time WHERE {condition}
    QUALIFY row_number() OVER (
        PARTITION BY window_start, station_id, step_id, broadcast_start ORDER BY snapshot_time DESC, seq DESC) = 1
), tagged AS (
    SELECT window_start, seq, unnest(list_distinct(themes)) AS theme FROM steps
)"""


STREAM_ENRICH_INDEX = f"""WITH {MESSAGES_CTE}
SELECT station_id || '_' || (doc ->> 'snapshot_time') AS document_id, strftime(snapshot_time, '%Y.%m.%d') AS index_day,
    msg_offset, {null_if_template("station_id")} AS station_id, {BRAND} AS station_brand,
    date_trunc('millisecond', snapshot_time) AS snapshot_ts, {null_if_template("step_id")} AS step_id,
    {null_if_template("content_type")} AS content_type, {null_if_template("doc ->> '$.current_show.show_title'")} AS show_title,
    {null_if_template("doc ->> '$.current_track.title'")} AS track_title, CAST(len(themes) AS INTEGER) AS theme_count
FROM messages QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY msg_offset DESC) = 1"""

STREAM_SNAPSHOT_LOG = f"""WITH {MESSAGES_CTE}
SELECT msg_offset AS seq, station_id, snapshot_time, step_id, broadcast_start,
    coalesce(content_type, 'blank') AS content_type, coalesce((doc ->> 'has_podcast') = 'true', false) AS has_podcast
FROM messages"""

STREAM_REALTIME_ANALYTICS = f"""WITH {MESSAGES_CTE}, steps AS (
    SELECT *, {_WINDOW_START} FROM messages WHERE {_IS_ON_TIME}
    QUALIFY row_number() OVER (
        PARTITION BY window_start, station_id, step_id, broadcast_start ORDER BY msg_offset DESC) = 1
)
SELECT window_start, 'steps' AS metric, station_id AS subject, CAST(count(*) AS DOUBLE) AS amount
    FROM steps GROUP BY ALL
UNION ALL SELECT window_start, 'mean_duration_s', station_id,
        avg(epoch_us(broadcast_end) - epoch_us(broadcast_start)) / 1e6
    FROM steps WHERE broadcast_end >= broadcast_start GROUP BY ALL
UNION ALL SELECT window_start, 'theme', theme, count(*)
    FROM (SELECT window_start, unnest(list_distinct(themes)) AS theme FROM steps) GROUP BY ALL
UNION ALL SELECT window_start, 'local_steps', station_id || ':' || content_type, count(*)
    FROM steps WHERE (doc ->> 'is_local_station') = 'true' AND content_type IS NOT NULL GROUP BY ALL
UNION ALL SELECT window_start, 'podcast_share', station_id,
        count(*) FILTER ((doc ->> 'has_podcast') = 'true') / count(*)
    FROM steps WHERE content_type = 'show' GROUP BY ALL
UNION ALL SELECT window_start, 'live_shows', station_id, count(*)
    FROM steps WHERE content_type = 'show' AND snapshot_time BETWEEN broadcast_start AND broadcast_end GROUP BY ALL"""

STREAM_LATE_DATA = f"""
SELECT {_WINDOW_START}, count(*) FILTER ({_IS_ON_TIME}) AS on_time, count(*) FILTER (NOT {_IS_ON_TIME}) AS late,
    max(epoch_us(received_at) - epoch_us(snapshot_time)) / 1e6 AS max_delay_s
FROM (SELECT DISTINCT seq, snapshot_time, received_at FROM snapshots) GROUP BY window_start"""

STREAM_STATION_ACTIVITY = f"""WITH {ON_TIME_CTE}
SELECT window_start, station_id, count(DISTINCT snapshot_time) AS polls,
    count(DISTINCT (snapshot_time, step_id, broadcast_start)) AS documents,
    count(DISTINCT (step_id, broadcast_start)) AS steps,
    count(DISTINCT (step_id, broadcast_start)) FILTER (is_current) AS on_air_steps
FROM on_time GROUP BY ALL"""

STREAM_THEME_TRENDS = f"""WITH {_window_steps_cte("is_current")}
SELECT window_start,
    CAST(row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, theme) AS INTEGER) AS place,
    theme, count(*) AS steps, count(*) / any_value(total) AS share
FROM tagged JOIN (SELECT window_start, count(DISTINCT seq) AS total FROM tagged GROUP BY ALL) USING (window_start)
GROUP BY window_start, theme QUALIFY place <= 5"""

STREAM_MUSIC_TALK_RATIO = f"""WITH {_window_steps_cte("true")}
SELECT window_start, station_id, {MUSIC_TALK_AGGS}, {MUSIC_TALK_RATIO_EXPRS} FROM steps GROUP BY window_start, station_id"""

STREAM_THEME_COOCCURRENCE = f"""WITH {_window_steps_cte("is_current")}
SELECT window_start, a.theme AS theme_a, b.theme AS theme_b, count(*) AS steps
FROM tagged a JOIN tagged b USING (window_start, seq) WHERE a.theme < b.theme GROUP BY ALL"""

STREAM_GEO_PATTERNS = f"""WITH {_window_steps_cte("is_current")}
SELECT window_start, CAST(floor(geo_location.lat) AS INTEGER) AS lat_cell,
    CAST(floor(geo_location.lon) AS INTEGER) AS lon_cell, content_type, count(*) AS steps,
    count(DISTINCT station_id) AS stations
FROM steps WHERE is_local_station AND lat_cell IS NOT NULL AND lon_cell IS NOT NULL GROUP BY ALL"""

STREAM_POPULAR_SHOW_ALERTS = f"""WITH {ON_TIME_CTE}
SELECT window_start, current_show.id AS episode_id, count(DISTINCT station_id) AS stations,
    min(snapshot_time) AS first_seen
FROM on_time WHERE is_current AND episode_id IS NOT NULL
GROUP BY window_start, episode_id HAVING count(DISTINCT station_id) >= 3"""

STREAM_BROADCAST_METRICS = f"""WITH {_window_steps_cte("is_current")}
SELECT window_start, station_id, {COUNT_AND_DURATION_AGGS} FROM steps GROUP BY window_start, station_id"""

STREAM_PODCAST_AVAILABILITY = f"""WITH {_window_steps_cte("is_current")}
SELECT window_start, count(*) AS shows, count(*) FILTER (has_podcast) AS with_podcast,
    with_podcast / shows AS podcast_share, avg(podcast_episode.duration) FILTER (has_podcast) AS mean_episode_s
FROM steps WHERE content_type = 'show' GROUP BY window_start"""

STREAM_CLOSED_WINDOW_METRICS = f"""{STREAM_BROADCAST_METRICS}
HAVING window_start + INTERVAL 5 MINUTE <= (SELECT max(snapshot_time) FROM steps) - INTERVAL 10 MINUTE"""

STREAM_NOW_PLAYING = f"""
SELECT station_id, snapshot_time, step_id, content_type, {TITLE} AS title, broadcast_start, broadcast_end
FROM snapshots WHERE is_current
QUALIFY row_number() OVER (
    PARTITION BY station_id
    ORDER BY snapshot_time DESC, broadcast_start DESC NULLS LAST, step_id DESC NULLS LAST, seq DESC) = 1"""

STREAM_OFFLINE_ALERTS = f"""WITH {ON_TIME_CTE}, polls AS (
    SELECT station_id, snapshot_time AS last_seen, snapshot_time + INTERVAL 900 SECOND AS alert_at,
        lead(snapshot_time) OVER (PARTITION BY station_id ORDER BY snapshot_time) AS recovered_at
    FROM (SELECT DISTINCT station_id, snapshot_time FROM on_time)
)
SELECT * FROM polls
WHERE coalesce(recovered_at, (SELECT max(snapshot_time) FROM on_time)) > alert_at
    AND station_id IN (SELECT station_id FROM stations WHERE monitored)"""

STREAM_DASHBOARD_REFRESH = """WITH shown AS (
    SELECT *, date_trunc('minute', snapshot_time) + to_minutes(age) AS refresh_at,
        (station_id, step_id, broadcast_start) AS step
    FROM snapshots, range(16) ages(age) WHERE refresh_at >= greatest(received_at, snapshot_time)
    QUALIFY row_number() OVER (
        PARTITION BY refresh_at, station_id, snapshot_time, step_id, broadcast_start ORDER BY seq DESC) = 1
), labelled AS (
    SELECT refresh_at, 'station' AS panel, station_id AS label, step FROM shown
    UNION ALL SELECT refresh_at, 'content', content_type, step FROM shown
    UNION ALL SELECT refresh_at, 'theme', unnest(list_distinct(themes)), step FROM shown
    UNION ALL SELECT refresh_at, 'map', station_id, step FROM shown WHERE is_local_station AND geo_location IS NOT NULL
    UNION ALL SELECT refresh_at, 'timeline', strftime(snapshot_time, '%H:%M'), step FROM shown
)
SELECT refresh_at, panel, label, count(*) AS documents, count(DISTINCT step) AS broadcasts FROM labelled GROUP BY ALL"""
