"""DuckDB reference SQL for the ``catalog`` queries."""

from aircheck.plans.common_sql import (
    CATALOG_RESPONSES_CTE,
    json_object,
    concat_theme_paths,
)


def _unnest_entries(query_name: str, path: str) -> str:
    return f"""SELECT * FROM (
        SELECT *, unnest(list) AS entry, generate_subscripts(list, 1) AS position
        FROM (SELECT *, json_extract(doc, {path}) AS list FROM answers WHERE query_name = '{query_name}'))
    WHERE (entry ->> 'id') IS NOT NULL"""


def _qualify_latest(key: str) -> str:
    return f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY fetched_at DESC, fetch_id DESC, position DESC) = 1"


BRAND_CATALOG = f"""WITH {CATALOG_RESPONSES_CTE}
SELECT entry ->> 'id' AS brand_id, entry ->> 'title' AS title, entry ->> 'baseline' AS baseline,
    entry ->> 'description' AS description, entry ->> 'websiteUrl' AS website_url,
    entry ->> 'playerUrl' AS player_url, entry ->> 'liveStream' AS live_stream, fetched_at
FROM ({_unnest_entries("brands", "'$.data.brands[*]'")}) {_qualify_latest("brand_id")}"""

BRAND_STATION_CATALOG = f"""WITH {CATALOG_RESPONSES_CTE}, radios AS (
    SELECT *, 'brand' AS kind FROM ({_unnest_entries("brand", "['$.data.brand']")})
    UNION ALL SELECT *, 'local' FROM ({_unnest_entries("brand", "'$.data.brand.localRadios[*]'")})
    UNION ALL SELECT *, 'web' FROM ({_unnest_entries("brand", "'$.data.brand.webRadios[*]'")})
)
SELECT doc ->> '$.data.brand.id' AS brand_id, kind, entry ->> 'id' AS station_id, entry ->> 'title' AS title,
    entry ->> 'description' AS description, entry ->> 'liveStream' AS live_stream
FROM radios WHERE brand_id IS NOT NULL {_qualify_latest("brand_id, kind, station_id")}"""

SHOW_CATALOG = f"""WITH {CATALOG_RESPONSES_CTE}
SELECT entry ->> 'id' AS show_id, entry ->> 'title' AS title, entry ->> 'url' AS url,
    entry ->> 'standFirst' AS description, entry ->> '$.podcast.rss' AS rss_url,
    entry ->> '$.podcast.itunes' AS store_url, {concat_theme_paths("entry")} AS themes
FROM ({_unnest_entries("showByUrl", "['$.data.showByUrl']")}) {_qualify_latest("show_id")}"""

TAXONOMY_CATALOG = f"""WITH {CATALOG_RESPONSES_CTE}, nodes AS (
    SELECT entry ->> 'id' AS taxonomy_id, entry ->> 'path' AS path, entry ->> 'type' AS kind,
        entry ->> 'title' AS title, entry ->> 'standFirst' AS summary,
        CASE WHEN kind = 'theme' AND path <> '' THEN string_split(path, '/') END AS segments
    FROM ({_unnest_entries("taxonomies", "'$.data.taxonomies.edges[*].node'")}) {_qualify_latest("taxonomy_id")}
)
SELECT * EXCLUDE segments, CAST(len(segments) AS INTEGER) AS depth, segments[1] AS category,
    CASE WHEN depth > 1 THEN array_to_string(segments[:-2], '/') END AS parent_path
FROM nodes"""

RECENT_EPISODES = f"""WITH {CATALOG_RESPONSES_CTE}, episodes AS (
    SELECT query_arg AS show_url, entry ->> 'id' AS episode_id, entry ->> 'title' AS title,
        CASE WHEN regexp_full_match(entry ->> 'published_date', '[+-]?[0-9]+')
            THEN to_timestamp(CAST(entry ->> 'published_date' AS BIGINT)) END AS published_at,
        entry ->> '$.podcastEpisode.url' AS audio_url,
        CAST(entry ->> '$.podcastEpisode.duration' AS BIGINT) AS duration_s
    FROM ({_unnest_entries("diffusionsOfShowByUrl", "'$.data.diffusionsOfShowByUrl.edges[*].node'")})
    WHERE query_arg IS NOT NULL {_qualify_latest("show_url, episode_id")}
)
SELECT show_url,
    CAST(row_number() OVER (PARTITION BY show_url ORDER BY published_at DESC NULLS LAST, episode_id) AS INTEGER)
        AS place,
    episode_id, title, published_at, audio_url, duration_s
FROM episodes QUALIFY place <= 10"""

_PAGES_CTE = f"""good_pages AS (
    SELECT *, doc ->> '$.data.paginatedGrid.cursor' AS next_cursor,
        json_extract(doc, '$.data.paginatedGrid.node.steps[*]') AS steps
    FROM (SELECT *, {json_object("body")} AS doc FROM grid_pages)
    WHERE json_type(doc, '$.data.paginatedGrid') = 'OBJECT' AND NOT json_exists(doc, '$.errors')
    QUALIFY row_number() OVER (
        PARTITION BY station_id, range_start, range_end, after_cursor ORDER BY fetched_at DESC, page_id DESC) = 1
)"""

PAGINATED_GRID_STEPS = f"""WITH {_PAGES_CTE}
SELECT page_id, CAST(position - 1 AS INTEGER) AS step_pos, station_id, step ->> 'id' AS step_id,
    CASE WHEN json_exists(step, '$.diffusion') THEN 'show' WHEN json_exists(step, '$.track') THEN 'music'
        ELSE 'blank' END AS content_type,
    CASE content_type WHEN 'show' THEN step ->> '$.diffusion.title'
        WHEN 'music' THEN step ->> '$.track.title' END AS title,
    to_timestamp(nullif(CAST(step ->> 'start' AS BIGINT), 0)) AS broadcast_start,
    to_timestamp(nullif(CAST(step ->> 'end' AS BIGINT), 0)) AS broadcast_end
FROM (SELECT page_id, station_id, unnest(steps) AS step, generate_subscripts(steps, 1) AS position FROM good_pages)
WHERE len(json_keys(step)) > 0"""

PAGE_CHAIN_AUDIT = f"""WITH RECURSIVE {_PAGES_CTE}, walk AS (
    SELECT station_id, range_start, range_end, page_id, next_cursor, len(steps) AS length
    FROM good_pages WHERE after_cursor IS NULL
    UNION
    SELECT station_id, range_start, range_end, p.page_id, p.next_cursor, len(p.steps)
    FROM walk w JOIN good_pages p USING (station_id, range_start, range_end) WHERE p.after_cursor = w.next_cursor
), walked AS (
    SELECT w.station_id, w.range_start, w.range_end, count(*) AS visited, sum(length) AS length,
        CASE WHEN bool_or(w.next_cursor IS NULL) THEN 'complete'
            WHEN count(p.page_id) = count(*) THEN 'loop' END AS ending
    FROM walk w LEFT JOIN good_pages p
        ON (p.station_id, p.range_start, p.range_end) = (w.station_id, w.range_start, w.range_end)
        AND p.after_cursor = w.next_cursor
    GROUP BY ALL
)
SELECT station_id, range_start, range_end, coalesce(ending, 'broken') AS status, coalesce(visited, 0) AS pages,
    CAST(coalesce(length, 0) AS BIGINT) AS elements, coalesce(held, 0) - coalesce(visited, 0) AS stray_pages
FROM (SELECT DISTINCT station_id, range_start, range_end FROM grid_pages)
LEFT JOIN walked USING (station_id, range_start, range_end)
LEFT JOIN (SELECT station_id, range_start, range_end, count(*) AS held FROM good_pages GROUP BY ALL)
    USING (station_id, range_start, range_end)"""
