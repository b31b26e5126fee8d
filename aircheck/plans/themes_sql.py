"""DuckDB SQL equivalents of the exact (non-approximate) queries in ``themes``."""

from aircheck.plans.common_sql import BROADCASTS_CTE, CATALOG_RESPONSES_CTE

_TAGGED = f"""{BROADCASTS_CTE}, tagged AS (
    SELECT seq, station_id, broadcast_start, current_show.id AS episode_id, unnest(list_distinct(themes)) AS theme
    FROM broadcasts
)"""

_NETWORK = f"""{_TAGGED}, nodes AS (
    SELECT theme, count(*) AS broadcasts FROM tagged GROUP BY theme
), links AS (
    SELECT a.theme, b.theme AS neighbour, count(*) AS weight
    FROM tagged a JOIN tagged b ON a.seq = b.seq AND a.theme <> b.theme GROUP BY ALL
)"""

THEME_VOCABULARY = f"""WITH {CATALOG_RESPONSES_CTE}, listed AS (
    SELECT node ->> 'path' AS path
    FROM (SELECT unnest(doc -> '$.data.taxonomies.edges[*].node') AS node FROM answers WHERE query_name = 'taxonomies')
    WHERE (node ->> 'type') = 'theme'
)
SELECT theme, min(snapshot_time) AS first_seen, max(snapshot_time) AS last_seen,
    count(DISTINCT station_id) AS stations, EXISTS (FROM listed WHERE path = theme) AS in_catalog
FROM (SELECT station_id, snapshot_time, unnest(themes) AS theme FROM snapshots) GROUP BY theme"""

THEME_DISTRIBUTION = f"""WITH {_TAGGED}, cut AS (
    SELECT DISTINCT seq, CAST(level AS INTEGER) AS level, array_to_string(segments[:level], '/') AS theme
    FROM (SELECT seq, string_split(theme, '/') AS segments, generate_subscripts(segments, 1) AS level FROM tagged)
    WHERE level <= 3
)
SELECT level, theme, count(*) AS broadcasts, count(*) / any_value(total) AS share
FROM cut JOIN (SELECT level, count(DISTINCT seq) AS total FROM cut GROUP BY level) USING (level)
GROUP BY level, theme"""

THEME_EVOLUTION = f"""WITH {_TAGGED}, periods AS (
    SELECT DISTINCT grain, CAST(date_trunc(grain, day) AS DATE) AS period_start
    FROM (
        SELECT unnest(generate_series(date_trunc('day', min(broadcast_start)), max(broadcast_start), INTERVAL 1 DAY))
            AS day
        FROM broadcasts
    ), (VALUES ('day'), ('week')) grains(grain)
), counted AS (
    SELECT grain, period_start, known.theme, count(seq) AS broadcasts
    FROM periods CROSS JOIN (SELECT DISTINCT theme FROM tagged WHERE broadcast_start IS NOT NULL) known
    LEFT JOIN tagged ON tagged.theme = known.theme AND CAST(date_trunc(grain, broadcast_start) AS DATE) = period_start
    GROUP BY ALL
)
SELECT *, broadcasts - lag(broadcasts) OVER (PARTITION BY grain, theme ORDER BY period_start) AS change FROM counted"""

THEME_DAILY_RHYTHM = f"""WITH {_TAGGED}, timed AS (
    SELECT DISTINCT seq, hour(broadcast_start) AS hour_of_day, split_part(theme, '/', 1) AS category
    FROM tagged WHERE broadcast_start IS NOT NULL
), grid AS (
    SELECT CAST(unnest(range(24)) AS INTEGER) AS hour_of_day, category FROM (SELECT DISTINCT category FROM timed)
)
SELECT grid.hour_of_day, category, count(seq) AS broadcasts, count(seq) / any_value(total) AS share
FROM grid LEFT JOIN timed USING (hour_of_day, category)
LEFT JOIN (SELECT hour_of_day, count(DISTINCT seq) AS total FROM timed GROUP BY ALL) USING (hour_of_day)
GROUP BY grid.hour_of_day, category"""

SPECIAL_COVERAGE = f"""WITH {_TAGGED}
SELECT date_trunc('hour', broadcast_start) AS hour_start, theme, count(DISTINCT station_id) AS stations,
    count(*) AS broadcasts, count(DISTINCT episode_id) AS episodes
FROM tagged WHERE broadcast_start IS NOT NULL GROUP BY hour_start, theme HAVING count(DISTINCT station_id) >= 5"""

CROSS_STATION_THEMES = f"""WITH {_TAGGED}, sets AS (
    SELECT CAST(broadcast_start AS DATE) AS broadcast_date, network_id, station_id, list(DISTINCT theme) AS themes
    FROM tagged JOIN stations USING (station_id) WHERE broadcast_start IS NOT NULL GROUP BY ALL
)
SELECT broadcast_date, a.station_id AS station_a, b.station_id AS station_b, network_id,
    len(list_intersect(a.themes, b.themes)) AS shared_themes,
    shared_themes / len(list_distinct(a.themes || b.themes)) AS jaccard
FROM sets a JOIN sets b USING (broadcast_date, network_id) WHERE station_a < station_b AND shared_themes > 0"""

THEME_COOCCURRENCE = f"""WITH {_NETWORK}
SELECT theme AS theme_a, neighbour AS theme_b, weight AS broadcasts, starts_with(neighbour, theme || '/') AS is_ancestor
FROM links WHERE theme < neighbour"""

THEME_GRAPH = f"""WITH {_NETWORK}
SELECT theme, broadcasts, count(neighbour) AS degree, CAST(coalesce(sum(weight), 0) AS BIGINT) AS weighted_degree,
    first(neighbour ORDER BY weight DESC, neighbour) AS top_neighbour
FROM nodes LEFT JOIN links USING (theme) GROUP BY theme, broadcasts"""

THEME_CENTRALITY = f"""WITH RECURSIVE {_NETWORK}, shares AS (
    SELECT theme, neighbour, weight / sum(weight) OVER (PARTITION BY theme) AS share FROM links
    UNION ALL
    SELECT lone.theme, nodes.theme, 1 / (SELECT count(*) FROM nodes)
    FROM (SELECT theme FROM nodes ANTI JOIN links USING (theme)) lone, nodes
), ranks AS (
    SELECT 0 AS iteration, theme, 1 / count(*) OVER () AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, neighbour, 0.15 / (SELECT count(*) FROM nodes) + 0.85 * sum(score * share)
    FROM ranks JOIN shares USING (theme) WHERE iteration < 20 GROUP BY iteration, neighbour
)
SELECT theme, score FROM ranks WHERE iteration = 20"""

THEME_CLUSTERS = f"""WITH RECURSIVE {_NETWORK}, strong AS (
    SELECT links.theme, neighbour FROM links JOIN nodes a USING (theme) JOIN nodes b ON b.theme = neighbour
    WHERE 5 * weight >= a.broadcasts + b.broadcasts - weight
), reach AS (
    SELECT theme, theme AS reached FROM nodes
    UNION SELECT reach.theme, neighbour FROM reach JOIN strong ON strong.theme = reached
)
SELECT theme, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY theme"""

SIMILAR_SHOWS = """WITH sets AS (
    SELECT network_id, current_show.show_id AS show_id, list_distinct(flatten(list(themes))) AS themes
    FROM snapshots JOIN stations USING (station_id) WHERE show_id IS NOT NULL GROUP BY ALL
), pairs AS (
    SELECT network_id, a.show_id, b.show_id AS similar_show_id,
        len(list_intersect(a.themes, b.themes)) AS shared_themes,
        shared_themes / len(list_distinct(a.themes || b.themes)) AS jaccard
    FROM sets a JOIN sets b USING (network_id) WHERE a.show_id <> b.show_id AND shared_themes > 0
)
SELECT network_id, show_id,
    CAST(row_number() OVER (PARTITION BY network_id, show_id ORDER BY jaccard DESC, similar_show_id) AS INTEGER)
        AS place,
    similar_show_id, shared_themes, jaccard
FROM pairs QUALIFY place <= 5"""

HOURLY_THEME_EVOLUTION = f"""WITH {BROADCASTS_CTE}, timed AS (
    SELECT date_trunc('hour', broadcast_start) AS hour_start, themes FROM broadcasts WHERE broadcast_start IS NOT NULL
), aired AS (
    SELECT hour_start, unnest(list_distinct(themes)) AS theme, 1 AS one FROM timed
), hours AS (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM timed
)
SELECT hour_start, theme, count(one) AS broadcasts,
    count(one) - lag(count(one)) OVER (PARTITION BY theme ORDER BY hour_start) AS change
FROM hours CROSS JOIN (SELECT DISTINCT theme FROM aired) LEFT JOIN aired USING (hour_start, theme)
GROUP BY hour_start, theme"""
