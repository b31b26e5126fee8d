"""Explicit schemas for the input tables. Neither batch nor streaming reads use schema inference."""

GEO_POINT = "struct<lat: double, lon: double>"
SHOW_FIELDS = """
    id: string, title: string, description: string, url: string, published_date: string,
    show_id: string, show_title: string"""
PODCAST_EPISODE = """
    struct<id: string, title: string, audio_url: string, player_url: string, duration: bigint, created: string>"""

# Fields of a snapshot document, which records one schedule step from a single poll.
DOCUMENT_FIELDS = (
    "step_id",
    "station_id",
    "station_name",
    "snapshot_time",
    "broadcast_start",
    "broadcast_end",
    "content_type",
    "is_local_station",
    "geo_location",
    "current_show",
    "podcast_episode",
    "current_track",
    "blank_title",
    "themes",
    "has_podcast",
    "is_current",
)

TABLES = {
    "snapshots": f"""
        seq bigint, received_at timestamp, step_id string, station_id string, station_name string,
        snapshot_time timestamp, broadcast_start timestamp, broadcast_end timestamp, content_type string,
        is_local_station boolean, geo_location {GEO_POINT}, current_show struct<{SHOW_FIELDS}>,
        podcast_episode {PODCAST_EPISODE},
        current_track struct<id: string, title: string, album: string, artists: array<string>>,
        blank_title string, themes array<string>, has_podcast boolean, is_current boolean""",
    "topic_messages": "msg_offset bigint, msg_key string, msg_value string, received_at timestamp",
    "grid_responses": """
        response_id bigint, cycle_id bigint, network_id bigint, station_id string, fetched_at timestamp,
        http_status int, body string""",
    "grid_pages": """
        page_id bigint, station_id string, range_start timestamp, range_end timestamp, fetched_at timestamp,
        after_cursor string, body string""",
    "catalog_responses": """
        fetch_id bigint, query_name string, query_arg string, fetched_at timestamp, http_status int, body string""",
    "grid_requests": "request_id bigint, station_id string, range_start timestamp, range_end timestamp",
    "stations": """
        station_id string, network_id bigint, station_group string, monitored boolean, lat double, lon double""",
    "known_episodes": "podcast_id string, registered_at timestamp",
    "brand_rules": "rule_no bigint, id_prefix string, brand string",
    "lexicon": "word string, polarity int, is_stop boolean",
    "personalities": "person_id bigint, full_name string",
    "saved_searches": "search_id bigint, query_text string",
    "episode_notes": """
        note_id bigint, episode_no bigint, revised_at timestamp, received_at timestamp, title string,
        description string""",
    "note_searches": "search_id bigint, query_text string",
}
