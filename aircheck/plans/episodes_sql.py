"""DuckDB SQL equivalents of the exact-result queries in ``episodes``."""


def _tokenize(text_expr: str) -> str:
    return rf"regexp_extract_all(strip_accents(lower({text_expr})), '[\pL\pN]+')"


def _space_delimit_tokens(text_expr: str) -> str:
    return f"' ' || array_to_string({_tokenize(text_expr)}, ' ') || ' '"


_EPISODES_CTE = """episodes AS (
    SELECT current_show.id AS episode_id, current_show.show_id AS show_id, current_show.title AS title,
        current_show.description AS description
    FROM snapshots WHERE episode_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY episode_id ORDER BY snapshot_time DESC, seq DESC) = 1
)"""

_TERMS_CTE = f"""{_EPISODES_CTE}, stop_words AS (
    SELECT word AS term FROM lexicon WHERE is_stop
), terms AS (
    SELECT * FROM (
        SELECT episode_id, true AS in_title, unnest({_tokenize("title")}) AS term FROM episodes
        UNION ALL SELECT episode_id, false, unnest({_tokenize("description")}) FROM episodes
    ) ANTI JOIN stop_words USING (term)
)"""

_QUERY_TERMS_CTE = f"""wanted AS (
    SELECT DISTINCT * FROM (SELECT search_id, unnest({_tokenize("query_text")}) AS term FROM saved_searches)
    ANTI JOIN stop_words USING (term)
)"""

SEARCH_TERM_INDEX = f"""WITH {_TERMS_CTE}
SELECT term, count(DISTINCT episode_id) AS episodes, count(*) AS occurrences,
    count(*) FILTER (in_title) AS title_occurrences
FROM terms GROUP BY term"""

SEARCH_SHOWS = f"""WITH {_TERMS_CTE}, {_QUERY_TERMS_CTE}, counted AS (
    SELECT episode_id, term, count(*) AS f, count(*) OVER (PARTITION BY term) AS n,
        sum(count(*)) OVER (PARTITION BY episode_id) AS length, sum(count(*)) OVER () AS total_length,
        (SELECT count(*) FROM episodes) AS total
    FROM terms GROUP BY episode_id, term
), scored AS (
    SELECT search_id, episode_id, sum(
        ln(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / (total_length / total)))
    ) AS score
    FROM counted JOIN wanted USING (term) GROUP BY ALL
)
SELECT search_id,
    CAST(row_number() OVER (PARTITION BY search_id ORDER BY round(score, 6) DESC, episode_id) AS INTEGER) AS place,
    episode_id, score
FROM scored QUALIFY place <= 10"""

SEARCH_HIGHLIGHTS = rf"""WITH {_TERMS_CTE}, {_QUERY_TERMS_CTE}
SELECT search_id, episode_id,
    array_to_string([
        if(list_contains(asked, strip_accents(lower(piece))), '<em>' || piece || '</em>', piece) FOR piece IN pieces
    ], '') AS highlighted,
    CAST(len([piece FOR piece IN pieces IF list_contains(asked, strip_accents(lower(piece)))]) AS INTEGER) AS matches
FROM (SELECT episode_id, regexp_extract_all(title, '[\pL\pN\pM]+|[^\pL\pN\pM]+') AS pieces FROM episodes),
    (SELECT search_id, list(term) AS asked FROM wanted GROUP BY search_id)
WHERE matches > 0"""

PERSONALITY_MENTIONS = f"""WITH {_EPISODES_CTE}, texts AS MATERIALIZED (
    SELECT episode_id, show_id, {_space_delimit_tokens("title")} AS title, {_space_delimit_tokens("description")} AS description FROM episodes
), names AS MATERIALIZED (
    SELECT person_id, {_space_delimit_tokens("full_name")} AS name FROM personalities WHERE len({_tokenize("full_name")}) > 0
)
SELECT person_id, episode_id, show_id, coalesce(contains(title, name), false) AS in_title,
    coalesce(contains(description, name), false) AS in_description
FROM texts, names WHERE in_title OR in_description"""

DESCRIPTION_SENTIMENT = f"""WITH {_EPISODES_CTE}, scored AS (
    SELECT episode_id, count(polarity) AS found, sum(polarity) AS total
    FROM (SELECT episode_id, unnest({_tokenize("description")}) AS word FROM episodes) JOIN lexicon USING (word)
    GROUP BY episode_id
)
SELECT episode_id, len({_tokenize("description")}) AS tokens, coalesce(found, 0) AS scored_tokens,
    CAST(coalesce(total, 0) AS BIGINT) AS score,
    CASE sign(score) WHEN 1 THEN 'positive' WHEN -1 THEN 'negative' ELSE 'neutral' END AS sentiment
FROM episodes LEFT JOIN scored USING (episode_id) WHERE description IS NOT NULL"""

NEW_PODCAST_EPISODES = """
SELECT podcast_episode.id AS podcast_id, snapshot_time AS first_seen, station_id, current_show.show_id AS show_id,
    podcast_episode.title AS title, podcast_episode.audio_url AS audio_url, podcast_episode.duration AS duration_s
FROM snapshots
WHERE podcast_episode.id IS NOT NULL AND podcast_episode.id NOT IN (SELECT podcast_id FROM known_episodes)
QUALIFY row_number() OVER (PARTITION BY podcast_episode.id ORDER BY snapshot_time, seq) = 1"""

SEARCH_INDEX_UPKEEP = f"""WITH notes AS (
    SELECT * FROM episode_notes, (VALUES (1), (2)) loads(load_no)
    WHERE load_no = 2 OR received_at < TIMESTAMPTZ '2026-03-09 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY load_no, episode_no ORDER BY revised_at DESC, note_id DESC) = 1
), terms AS (
    SELECT load_no, episode_no, unnest({_tokenize("concat_ws(' ', title, description)")}) AS term FROM notes
), counted AS (
    SELECT load_no, episode_no, term, count(*) AS f, count(*) OVER (PARTITION BY load_no, term) AS n,
        sum(count(*)) OVER (PARTITION BY load_no, episode_no) / sum(count(*)) OVER (PARTITION BY load_no) AS share
    FROM terms WHERE term NOT IN (SELECT word FROM lexicon WHERE is_stop) GROUP BY load_no, episode_no, term
), scored AS (
    SELECT load_no, search_id, episode_no,
        sum(ln(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * share * total))) AS score
    FROM counted JOIN (SELECT load_no, count(*) AS total FROM notes GROUP BY ALL) USING (load_no)
    JOIN (SELECT DISTINCT search_id, unnest({_tokenize("query_text")}) AS term FROM note_searches) USING (term)
    GROUP BY ALL
)
SELECT load_no, search_id, (row_number() OVER (hits ORDER BY round(score, 6) DESC, episode_no))::INT AS place,
    episode_no, score, count(*) OVER hits AS total_hits
FROM scored WINDOW hits AS (PARTITION BY load_no, search_id) QUALIFY place <= 10"""
