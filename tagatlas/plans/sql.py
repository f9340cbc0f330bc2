"""SQL fragments for the DuckDB queries, implemented independently of the Spark expressions."""

_ANCHOR_ALIASES = """'#covid19', '#covid', '#coronavirus', '#covid-19', '#covid_19', '#covidー19',
    '#covid2019', '#covid__19'"""
TERMS = f"[{_ANCHOR_ALIASES}, 'covid19-virus']"


def split(text: str) -> str:
    """Split ``text`` into a list of tokens, including empty ones."""
    return rf"regexp_split_to_array({text}, '[ \r\n]')"


def strip(token: str) -> str:
    """Strip one trailing punctuation mark from ``token``."""
    return f"regexp_replace({token}, '[,.!?:)-]$', '')"


def tag_of_token(variant: str = "stream") -> str:
    """Normalize the ``token`` column to a tag using the cleaning variant, or null if rejected."""
    stripped = strip("token")
    lookup_key = "token" if variant == "fused" else stripped
    if variant == "unfused":
        is_allowed = "token NOT IN ('#breaking', '#watch')"
    else:
        is_allowed = "lower(token) NOT IN ('#breaking', '#watch') AND lower(token) NOT LIKE '%rt'"
    return f"""CASE WHEN token LIKE '#_%' AND NOT regexp_matches(token, '[…@]') AND {is_allowed}
        THEN if(lower({lookup_key}) IN ({_ANCHOR_ALIASES}), '#covid19', {stripped}) END"""


def tagged(source: str, text_col: str = "text", variant: str = "stream") -> str:
    """Explode ``source`` into one row per ``tag`` occurrence in ``text_col``."""
    return f"""(
        SELECT *, {tag_of_token(variant)} AS tag
        FROM (SELECT *, unnest({split(text_col)}) AS token FROM {source})
        WHERE tag IS NOT NULL)"""


def assign_regions(source: str) -> str:
    """Join each row of ``source`` to every region whose bounding box contains it."""
    return (
        f"(SELECT p.*, r.abbr, r.region_id FROM {source} p JOIN regions r ON {IN_BOX})"
    )


def utc_timestamp(timestamp: str) -> str:
    """Convert ``timestamp`` to UTC, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({timestamp}))"


def utc_day(timestamp: str) -> str:
    """Extract the UTC date from ``timestamp``."""
    return f"{utc_timestamp(timestamp)}::DATE"


def period_start(timestamp: str, seconds: int = 10) -> str:
    """Truncate ``timestamp`` to the start of its epoch-aligned period."""
    return f"time_bucket(INTERVAL {seconds} SECOND, {utc_timestamp(timestamp)}, TIMESTAMP '1970-01-01')"


def rank(partition_by: str, order_by: str = "n DESC, tag") -> str:
    """Build a ``rank`` column from the row number within each window partition."""
    return f"(row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}))::INT AS rank"


def severity_band(case_total: str) -> str:
    """Bucket a case total into a severity band."""
    thresholds = "[100, 500, 2000, 5000, 15000, 50000, 100000]"
    return f"len(list_filter({thresholds}, lambda edge: coalesce({case_total}, 0) > edge))::INT"


def json_string(document: str, path: str) -> str:
    """Extract the value at ``path`` if it is a JSON string, otherwise null."""
    return f"if(json_type({document}, '{path}') = 'VARCHAR', {document} ->> '{path}', NULL)"


def json_number(document: str, path: str) -> str:
    """Extract the value at ``path`` if it is a JSON number, otherwise null."""
    is_number = f"json_type({document}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"if({is_number}, try_cast({document} ->> '{path}' AS DOUBLE), NULL)"


def json_object(text: str) -> str:
    """Parse ``text`` as a JSON object, rejecting the trailing commas and NaNs DuckDB allows."""
    outside_strings = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '""', 'g')"""
    is_strict = rf"NOT regexp_matches({outside_strings}, ',\s*[\]}}]|(?i:nan|inf)')"
    parsed = f"try_cast({text} AS JSON)"
    return f"if({is_strict} AND json_type({parsed}) = 'OBJECT', {parsed}, NULL)"


def polygons(geometry: str) -> str:
    """Extract the list of polygons from a GeoJSON geometry."""
    return f"""CASE {geometry} ->> 'type'
        WHEN 'Polygon' THEN [try_cast({geometry} -> 'coordinates' AS DOUBLE[][][])]
        WHEN 'MultiPolygon' THEN try_cast({geometry} -> 'coordinates' AS DOUBLE[][][][]) END"""


def points_in_shapes(source: str) -> str:
    """Match each distinct post ``lat, lon`` to the ``id`` of every ``geometry`` containing it."""
    return f"""(
        WITH shapes AS (
            SELECT id, {polygons("shape")} AS parts
            FROM (SELECT id, {json_object("geometry")} AS shape FROM {source})),
        parts AS (SELECT id, generate_subscripts(parts, 1) part, unnest(parts) rings FROM shapes),
        rings AS (SELECT id, part, generate_subscripts(rings, 1) ring, unnest(rings) ps FROM parts),
        edges AS (
            SELECT id, part, ring, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
            FROM (SELECT id, part, ring, unnest(ps) a, unnest(ps[2:] || ps[:1]) b FROM rings)),
        enclosing AS (
            SELECT id, part, ring, lat, lon
            FROM (SELECT DISTINCT lat, lon FROM posts)
            JOIN edges ON lat >= least(y1, y2) AND lat < greatest(y1, y2)
            WHERE lon < x1 + (x2 - x1) * (lat - y1) / (y2 - y1)
            GROUP BY ALL HAVING count(*) % 2 = 1)
        SELECT DISTINCT id, lat, lon FROM enclosing
        GROUP BY id, part, lat, lon HAVING max(ring) = 1)"""


IN_BOX = "lat BETWEEN lat_min AND lat_max AND lon BETWEEN lon_min AND lon_max"
USED_TERMS = f"list_transform({split('text')}, lambda token: lower({strip('token')}))"
HAS_TERM = f"coalesce(list_has_any({USED_TERMS}, {TERMS}), false)"

SUBSCRIPTION_BOXES = r"""(
    SELECT *, edges[1] AS lat_min, edges[2] AS lon_min, edges[3] AS lat_max, edges[4] AS lon_max
    FROM (SELECT *, if(regexp_full_match(box || ',', '( *[+-]?(\d+\.?\d*|\.\d+) *,){4}'),
                       try_cast(string_split(box, ',') AS DOUBLE[]), NULL) AS edges
          FROM subscriptions))"""

ENGLISH_POSTS = "(SELECT * FROM posts WHERE lang = 'en')"
DISTINCT_POSTS = "(SELECT DISTINCT * FROM posts)"
POST_TAGS = f"(SELECT DISTINCT post_id, tag FROM {tagged('posts')})"
LINE_TAGS = tagged("text_lines", "value")

VALID_COUNTS = "(SELECT * FROM stored_counts WHERE tag IS NOT NULL AND n > 0)"
REGION_TOTALS = (
    f"(SELECT abbr, tag, sum(n)::BIGINT AS n FROM {VALID_COUNTS} GROUP BY ALL)"
)

CASE_AGGREGATES = (
    "sum(confirmed_cases)::BIGINT AS confirmed_cases, sum(deaths)::BIGINT AS deaths"
)
LATEST_REPORTS = (
    "(SELECT * FROM case_reports WHERE date = (SELECT max(date) FROM case_reports))"
)
LATEST_CASE_TOTALS = (
    f"(SELECT state AS abbr, {CASE_AGGREGATES} FROM {LATEST_REPORTS} GROUP BY state)"
)
STATE_TOTALS = """(
    SELECT state, date, sum(confirmed_cases)::BIGINT AS total FROM case_reports
    WHERE state IS NOT NULL AND date IS NOT NULL AND confirmed_cases IS NOT NULL GROUP BY ALL)"""

FEED = f"""(
    SELECT *, {json_string("body", "$.text")} AS text, {json_string("body", "$.id_str")} AS post_id,
        {json_string("body", "$.lang")} AS lang,
        {json_number("body", "$.coordinates.coordinates[1]")} AS lat,
        {json_number("body", "$.coordinates.coordinates[0]")} AS lon
    FROM (SELECT *, {json_object("payload")} AS body FROM feed_messages))"""
FEED_POSTS = f"(SELECT * FROM {FEED} WHERE text IS NOT NULL)"
ENGLISH_FEED_TAGS = tagged(
    assign_regions(f"(SELECT * FROM {FEED_POSTS} WHERE lang = 'en')")
)


def area_topics(source: str, area_col: str) -> str:
    """Compute the post count, anchor post count and top non-anchor tag per ``area_col``."""
    return f"""
        WITH placed AS (
            SELECT *, post_id IN (SELECT post_id FROM {POST_TAGS} WHERE tag = '#covid19') anchored
            FROM {source}),
        leads AS (
            SELECT *, {rank(area_col)}
            FROM (SELECT {area_col}, tag, count(*) AS n
                  FROM {tagged("placed")} WHERE tag <> '#covid19' GROUP BY ALL)
            QUALIFY rank = 1)
        SELECT {area_col}, posts, anchor_posts, tag AS lead_tag, n AS lead_n
        FROM (SELECT {area_col}, count(*) AS posts, count(*) FILTER (anchored) AS anchor_posts
              FROM placed GROUP BY ALL)
        LEFT JOIN leads USING ({area_col})"""


def example_lists(limit: int, anchored: bool) -> str:
    """Collect the ``ids`` of the latest ``limit`` posts for each ``folded_tag``."""
    anchor_posts = f"SELECT post_id FROM {POST_TAGS} WHERE tag = '#covid19'"
    condition = f"post_id IN ({anchor_posts})" if anchored else "true"
    return f"""(
        SELECT folded_tag, list(post_id ORDER BY ts DESC, post_id DESC)[:{limit}] AS ids
        FROM (SELECT DISTINCT lower(tag) AS folded_tag, post_id, ts FROM {tagged("posts")})
        WHERE {condition} GROUP BY folded_tag)"""
