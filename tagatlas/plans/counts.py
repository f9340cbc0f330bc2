"""Queries that read and maintain the stored window counts."""

from pyspark.sql import DataFrame, SparkSession

from tagatlas.functions.tags import ANCHOR_TAG
from tagatlas.jobs import counts as jobs
from tagatlas.jobs.loading import drain_staging, with_window_start, summarize_load
from tagatlas.operators import renames, stored, trends
from tagatlas.plans import sql
from tagatlas.plans.output import resolve_output_folder
from tagatlas.sinks.table import Table
from tagatlas.sources.tables import DataFolder


def top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's top 11 tags by count, with the region ID and each tag's report role."""
    data = DataFolder(spark, data_dir)
    ranked_tags = trends.top_tags(stored.region_totals(data["stored_counts"]))
    return trends.with_roles(ranked_tags, data["regions"])


TOP_TAGS_SQL = f"""
    SELECT abbr, rank, region_id, tag, n,
        CASE rank WHEN 1 THEN 'skipped' WHEN 2 THEN 'lead' ELSE 'subtopic' END AS role
    FROM (SELECT *, {sql.rank("abbr")} FROM {sql.REGION_TOTALS}) LEFT JOIN regions USING (abbr)
    WHERE rank <= 11
"""


def latest_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the tags in each region's latest non-empty window, as in an overwrite-mode snapshot."""
    counts = stored.filter_valid_counts(DataFolder(spark, data_dir)["stored_counts"])
    return trends.rank_all_tags(trends.latest_window(counts), ["abbr"])


LATEST_WINDOW_SQL = f"""
    SELECT *, {sql.rank("abbr, window_start")}
    FROM (SELECT abbr, {sql.utc_timestamp("window_start")} AS window_start, tag, sum(n)::BIGINT AS n
          FROM {sql.VALID_COUNTS} GROUP BY ALL)
    QUALIFY window_start = max(window_start) OVER (PARTITION BY abbr)
"""


def region_table_scan(
    spark: SparkSession, data_dir: str, output: str | None = None, abbr: str = "EL"
) -> DataFrame:
    """Write counts partitioned by region, then sum one region's tags from its partition only."""
    table = jobs.get_region_partitioned_table(
        spark, resolve_output_folder(spark, output)
    )
    table.replace(DataFolder(spark, data_dir)["stored_counts"])
    return stored.tag_activity(table.read_partitions([abbr]))


REGION_TABLE_SCAN_SQL = f"""
    SELECT tag, sum(n)::BIGINT AS n, count(DISTINCT window_start) AS windows,
        {sql.utc_timestamp("max(window_start)")} AS last_window
    FROM {sql.VALID_COUNTS} WHERE abbr = 'EL' GROUP BY tag
"""


def csv_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each region's tag totals as unquoted CSV lines."""
    counts = DataFolder(spark, data_dir)["stored_counts"]
    return jobs.export_csv_lines(counts, resolve_output_folder(spark, output))


CSV_LINES_SQL = f"SELECT abbr, tag, tag || ',' || n AS line FROM {sql.REGION_TOTALS}"


def load_staged_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    window: str | None = None,
) -> DataFrame:
    """Overwrite stored counts with staged JSON counts; each region's load is all-or-nothing."""
    data = DataFolder(spark, data_dir)
    output = resolve_output_folder(spark, output)
    counts = jobs.get_region_partitioned_table(spark, f"{output}/counts")
    counts.create(data["stored_counts"])
    staging = Table(spark, f"{output}/staging", partition_by="abbr", keep=0)
    staging.replace_partitions(data["staged_counts"])
    lines = with_window_start(staging.read(), counts, window)
    load_result = drain_staging(
        lines, staging, counts, Table(spark, f"{output}/bad_lines")
    )
    return summarize_load(counts, load_result)


LOAD_STAGED_COUNTS_SQL = rf"""
    WITH lines AS (
        SELECT abbr, body ->> 'hashtags' AS tag, try_cast(body ->> 'count' AS BIGINT) AS n,
            body IS NOT NULL
            AND coalesce(json_type(body, '$.hashtags'), 'NULL') IN ('NULL', 'VARCHAR')
            AND coalesce(json_type(body, '$.count'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
            AS good
        FROM (SELECT *, {sql.json_object("value")} AS body FROM staged_counts)
        WHERE file_name LIKE 'part-%.json' AND regexp_matches(value, '[^ \t\r\n]')),
    sound AS (SELECT abbr FROM lines GROUP BY abbr HAVING bool_and(good))
    SELECT abbr, tag, count(*) AS row_count, coalesce(sum(n), 0)::BIGINT AS n, replaced
    FROM (SELECT abbr, tag, n, true AS replaced FROM lines SEMI JOIN sound USING (abbr)
          UNION ALL SELECT abbr, tag, n, false FROM stored_counts ANTI JOIN sound USING (abbr))
    WHERE tag IS NOT NULL GROUP BY abbr, tag, replaced
"""


def backfill_window_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recompute window counts from archived posts and upsert them into the stored counts."""
    data = DataFolder(spark, data_dir)
    archive = jobs.CountsArchive(spark, resolve_output_folder(spark, output))
    archive.start_from(data["stored_counts"])
    return archive.backfill(data["posts"], data["regions"])


BACKFILL_WINDOW_COUNTS_SQL = f"""
    SELECT abbr, window_start, tag, coalesce(new_n, old_n) AS n,
        CASE WHEN new_n IS NULL THEN 'kept' WHEN old_n IS NULL THEN 'inserted' ELSE 'updated' END
        AS action
    FROM (SELECT abbr, {sql.utc_timestamp("window_start")} AS window_start, tag, sum(n)::BIGINT AS old_n
          FROM {sql.VALID_COUNTS} GROUP BY ALL)
    FULL JOIN (SELECT abbr, {sql.period_start("ts")} AS window_start, tag, count(*) AS new_n
               FROM {sql.tagged(sql.assign_regions(sql.ENGLISH_POSTS))} GROUP BY ALL)
    USING (abbr, window_start, tag)
"""


def rollup_stored_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Roll up window counts into daily counts at region and country level."""
    counts = DataFolder(spark, data_dir)["stored_counts"]
    return jobs.store_daily_rollup(counts, resolve_output_folder(spark, output))


ROLLUP_STORED_COUNTS_SQL = f"""
    SELECT level, abbr, {sql.utc_day("window_start")} AS day, tag,
        sum(window_n)::BIGINT AS n, count(*) AS windows, max(window_n)::BIGINT AS peak
    FROM (SELECT 'region' AS level, abbr, window_start, tag, sum(n) AS window_n
          FROM {sql.VALID_COUNTS} GROUP BY ALL
          UNION ALL
          SELECT 'country', '*', window_start, tag, sum(n) FROM {sql.VALID_COUNTS} GROUP BY ALL)
    GROUP BY ALL
"""


def retag_stored_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    old_tag: str = "#COVID__19",
    new_tag: str = ANCHOR_TAG,
) -> DataFrame:
    """Rename an outdated tag in the stored counts and sum rows that end up with the same key."""
    table = Table(spark, resolve_output_folder(spark, output))
    return jobs.rename_tag(
        DataFolder(spark, data_dir)["stored_counts"], old_tag, new_tag, table
    )


RETAG_STORED_COUNTS_SQL = f"""
    SELECT abbr, {sql.utc_timestamp("window_start")} AS window_start, new_tag AS tag, sum(n)::BIGINT AS n,
        sum(moved)::BIGINT AS renamed_n
    FROM (SELECT *, if(tag = '#COVID__19', '#covid19', tag) AS new_tag,
              if(tag = '#COVID__19', n, 0) AS moved
          FROM {sql.VALID_COUNTS})
    GROUP BY ALL
"""


def replay_tag_renames(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the rename history to the stored counts, including chained and reverted renames."""
    data = DataFolder(spark, data_dir)
    table = Table(spark, resolve_output_folder(spark, output))
    return jobs.replay_renames(data["stored_counts"], data["tag_renames"], table)


REPLAY_TAG_RENAMES_SQL = f"""
    WITH RECURSIVE names AS (
        SELECT DISTINCT tag AS source, tag AS name, NULL::BIGINT AS last_id, 0 AS step
        FROM {sql.VALID_COUNTS}
        UNION ALL
        SELECT source, arg_min(new_tag, rename_id), min(rename_id), step + 1
        FROM names JOIN tag_renames ON old_tag = name
        WHERE new_tag IS NOT NULL AND coalesce(rename_id > last_id, true)
        GROUP BY source, step)
    SELECT abbr, final AS tag, sum(n)::BIGINT AS n, count(*) AS source_tags
    FROM {sql.REGION_TOTALS} totals
    JOIN (SELECT source, arg_max(name, step) AS final FROM names GROUP BY source)
        ON source = totals.tag
    GROUP BY abbr, final
"""


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest renames by matching each hashtag to a more frequent one at edit distance 1."""
    return renames.spelling_variants(
        stored.filter_valid_counts(DataFolder(spark, data_dir)["stored_counts"])
    )


SPELLING_VARIANTS_SQL = f"""
    WITH sums AS (
        SELECT lower(tag) AS name, sum(n)::BIGINT AS n
        FROM {sql.VALID_COUNTS} WHERE length(lower(tag)) >= 6 GROUP BY name),
    shortened AS (
        SELECT name, i, left(name, i) || substr(name, i + 2) AS rest
        FROM (SELECT name, unnest(range(length(name))) AS i FROM sums)),
    neighbours AS (
        SELECT a.name, b.name AS other FROM shortened a JOIN shortened b USING (i, rest)
        UNION SELECT name, rest FROM shortened
        UNION SELECT rest, name FROM shortened)
    SELECT a.name AS tag, a.n, b.name AS suggested_tag, b.n AS suggested_n
    FROM neighbours JOIN sums a USING (name) JOIN sums b ON b.name = other
    WHERE b.n > a.n
    QUALIFY row_number() OVER (PARTITION BY a.name ORDER BY b.n DESC, b.name) = 1
"""
