"""Common table expressions shared by the DuckDB queries. The session time zone must be UTC."""

DOCUMENTS_CTE = """documents AS (
    SELECT * FROM snapshots
    QUALIFY row_number() OVER (
        PARTITION BY station_id, snapshot_time, step_id, broadcast_start ORDER BY seq DESC) = 1
)"""

DURATION = """CASE WHEN broadcast_end >= broadcast_start
    THEN CAST(epoch(broadcast_end) - epoch(broadcast_start) AS BIGINT) END"""

TITLE = """CASE content_type
    WHEN 'show' THEN current_show.title WHEN 'music' THEN current_track.title ELSE blank_title END"""

BRAND = "(SELECT arg_min(brand, rule_no) FROM brand_rules WHERE starts_with(station_id, id_prefix))"

BROADCASTS_CTE = f"""broadcasts AS (
    SELECT *, {DURATION} AS duration_s FROM snapshots
    QUALIFY row_number() OVER (
        PARTITION BY station_id, step_id, broadcast_start ORDER BY snapshot_time DESC, seq DESC) = 1
)"""


def json_object(text: str) -> str:
    """Return SQL that parses ``text`` as JSON, yielding null unless it is a valid JSON object."""
    return f"CASE WHEN json_type(TRY_CAST({text} AS JSON)) = 'OBJECT' THEN TRY_CAST({text} AS JSON) END"


def null_if_template(text: str) -> str:
    """Return SQL that replaces ``text`` with null if it is an unresolved template placeholder."""
    return f"CASE WHEN NOT (starts_with({text}, '%{{') AND ends_with({text}, '}}')) THEN {text} END"


def concat_theme_paths(json_expr: str) -> str:
    """Return SQL that joins the theme paths of the JSON object ``json_expr`` into a pipe-delimited string."""
    return f"""coalesce(array_to_string([
        node ->> 'path' FOR node IN json_extract({json_expr}, '$.taxonomiesConnection.edges[*].node')
        IF (node ->> 'type') = 'theme' AND (node ->> 'path') <> ''], '|'), '')"""


def parse_name_list(json_expr: str) -> str:
    """Return SQL that lists the non-null names in ``json_expr``, which is a JSON array or a single string."""
    return f"""CASE json_type({json_expr})
        WHEN 'VARCHAR' THEN [json_extract_string({json_expr}, '$')]
        WHEN 'ARRAY' THEN [name FOR name IN json_extract_string({json_expr}, '$[*]') IF name IS NOT NULL] END"""


def _parse_timestamp(field: str) -> str:
    return f"""CASE WHEN regexp_matches(doc ->> '{field}', '^\\d{{4}}-\\d\\d-\\d\\dT\\d\\d:\\d\\d')
        THEN TRY_CAST(doc ->> '{field}' AS TIMESTAMPTZ) END AS {field}"""


MESSAGES_CTE = f"""deliveries AS (
    SELECT *, doc ->> 'station_id' AS station_id, doc ->> 'step_id' AS step_id,
        doc ->> 'content_type' AS content_type,
        CASE WHEN json_type(doc, '$.themes') = 'ARRAY' THEN doc ->> '$.themes[*]' END AS themes,
        {_parse_timestamp("snapshot_time")}, {_parse_timestamp("broadcast_start")}, {_parse_timestamp("broadcast_end")}
    FROM (SELECT *, {json_object("msg_value")} AS doc FROM topic_messages)
), valid_deliveries AS (
    SELECT * FROM deliveries WHERE station_id IS NOT NULL AND snapshot_time IS NOT NULL
), messages AS (
    SELECT DISTINCT ON (msg_offset) * FROM valid_deliveries
)"""

CATALOG_RESPONSES_CTE = f"""answers AS (
    SELECT * FROM (SELECT *, {json_object("body")} AS doc FROM catalog_responses WHERE http_status < 400)
    WHERE NOT json_exists(doc, '$.errors')
)"""
