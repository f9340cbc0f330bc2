"""DDL schemas for the input tables, keyed by table name."""

SCHEMAS = {
    "posts": (
        "post_id BIGINT, ts TIMESTAMP, received_at TIMESTAMP, author_id BIGINT, "
        "text STRING, lang STRING, lat DOUBLE, lon DOUBLE"
    ),
    "feed_messages": "message_id BIGINT, received_at TIMESTAMP, payload STRING",
    "text_lines": "line_id BIGINT, abbr STRING, received_at TIMESTAMP, value STRING",
    "stored_counts": "abbr STRING, window_start TIMESTAMP, tag STRING, n BIGINT",
    "staged_counts": "line_id BIGINT, abbr STRING, file_name STRING, value STRING",
    "tag_renames": "rename_id BIGINT, old_tag STRING, new_tag STRING",
    "case_reports": (
        "county_id BIGINT, county_name STRING, state STRING, date DATE, "
        "confirmed_cases BIGINT, deaths BIGINT"
    ),
    "map_files": "file_id BIGINT, file_name STRING, content STRING",
    "page_requests": "request_id BIGINT, requested_at TIMESTAMP, name STRING",
    "regions": (
        "region_id STRING, name STRING, abbr STRING, "
        "lat_min DOUBLE, lon_min DOUBLE, lat_max DOUBLE, lon_max DOUBLE"
    ),
    "map_features": (
        "id STRING, type STRING, properties STRUCT<name: STRING, density: DOUBLE>, geometry STRING"
    ),
    "subscriptions": "subscription_id BIGINT, terms ARRAY<STRING>, langs ARRAY<STRING>, box STRING",
}
