"""Queries on case and death counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagatlas.operators import cases
from tagatlas.plans import sql
from tagatlas.plans.output import resolve_output_folder
from tagatlas.sinks.table import Table
from tagatlas.sources.tables import DataFolder
from tagatlas.streaming.job import AVAILABLE_NOW, Schedule
from tagatlas.streaming.totals import LiveCaseTotals


def case_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum cases and deaths by state and date, flagging the latest date, which the report uses."""
    reports = DataFolder(spark, data_dir)["case_reports"]
    is_latest = F.col("date") == cases.latest_date(reports)
    return cases.compute_state_totals(reports).withColumn("is_latest", is_latest)


CASE_TOTALS_SQL = f"""
    SELECT state, date, {sql.CASE_AGGREGATES},
        date = (SELECT max(date) FROM case_reports) AS is_latest
    FROM case_reports WHERE state IS NOT NULL AND date IS NOT NULL GROUP BY state, date
"""


def daily_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's new cases and seven-day moving average from its cumulative totals."""
    return cases.compute_new_cases(DataFolder(spark, data_dir)["case_reports"])


DAILY_NEW_CASES_SQL = f"""
    SELECT *, sum(new_cases) OVER (PARTITION BY state ORDER BY date
                                   RANGE INTERVAL 6 DAY PRECEDING) / 7 AS avg_7d
    FROM (SELECT *, total - lag(total) OVER (PARTITION BY state ORDER BY date) AS new_cases
          FROM {sql.STATE_TOTALS})
"""


def severity_band_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each continuous period that a state spent in one severity band (map colour)."""
    return cases.find_severity_periods(DataFolder(spark, data_dir)["case_reports"])


SEVERITY_BAND_SPELLS_SQL = f"""
    WITH numbered AS (
        SELECT *, row_number() OVER (PARTITION BY state ORDER BY date)
            - row_number() OVER (PARTITION BY state, band ORDER BY date) AS spell
        FROM (SELECT *, {sql.severity_band("confirmed_cases")} AS band FROM ({CASE_TOTALS_SQL})))
    SELECT *, lag(band) OVER (PARTITION BY state ORDER BY first_date) AS previous_band
    FROM (SELECT state, min(date) AS first_date, max(date) AS last_date, band, count(*) AS dates
          FROM numbered GROUP BY state, band, spell)
"""


def case_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit raw case reports for duplicates, conflicts, gaps, decreasing totals and staleness."""
    return cases.audit_counties(DataFolder(spark, data_dir)["case_reports"])


CASE_REPORT_AUDIT_SQL = """
    WITH days AS (
        SELECT county_id, date, count(*) AS copies, count(DISTINCT confirmed_cases) AS versions,
            max(confirmed_cases) < lag(max(confirmed_cases)) OVER dates AS fell,
            date - lag(date) OVER dates - 1 AS gap
        FROM case_reports WHERE date IS NOT NULL AND confirmed_cases IS NOT NULL
        GROUP BY county_id, date WINDOW dates AS (PARTITION BY county_id ORDER BY date))
    SELECT county_id, unusable_rows, count(*) FILTER (copies > 1) AS repeated_dates,
        count(*) FILTER (versions > 1) AS conflicting_dates,
        coalesce(sum(gap), 0)::BIGINT AS missing_dates, count(*) FILTER (fell) AS falls,
        ((SELECT max(date) FROM case_reports) - max(date))::INT AS days_behind
    FROM (SELECT county_id,
              count(*) FILTER (date IS NULL OR confirmed_cases IS NULL) AS unusable_rows
          FROM case_reports GROUP BY county_id)
    LEFT JOIN days USING (county_id)
    GROUP BY county_id, unusable_rows
"""


def repair_case_series(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a non-decreasing daily case series for each county, interpolating missing dates."""
    table = Table(spark, resolve_output_folder(spark, output))
    table.replace(cases.repair_series(DataFolder(spark, data_dir)["case_reports"]))
    return table.read()


REPAIR_CASE_SERIES_SQL = """
    WITH reports AS (
        SELECT county_id, date, max(confirmed_cases) AS reported,
            min(reported) OVER (PARTITION BY county_id ORDER BY date DESC) AS low
        FROM case_reports WHERE date IS NOT NULL AND confirmed_cases IS NOT NULL
        GROUP BY county_id, date),
    calendar AS (
        SELECT county_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS day
        FROM reports GROUP BY county_id)
    SELECT c.county_id, day AS date, if(a.date = day, a.reported, NULL) AS reported,
        (a.low + (b.low::HUGEINT - a.low) * (day - a.date) // greatest(b.date - a.date, 1))::BIGINT
            AS repaired,
        CASE WHEN a.date < day THEN 'filled' WHEN a.low < a.reported THEN 'lowered' ELSE 'kept' END
            AS status
    FROM calendar c
    ASOF JOIN reports a ON a.county_id = c.county_id AND day >= a.date
    ASOF JOIN reports b ON b.county_id = c.county_id AND day <= b.date
"""


def live_case_totals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Stream case reports, keep the latest for each county and aggregate them by state."""
    data = DataFolder(spark, data_dir)
    output = resolve_output_folder(spark, output)
    job = LiveCaseTotals(spark, output)
    return job.run(data.stream("case_reports"), f"{output}/checkpoint", schedule)


LIVE_CASE_TOTALS_SQL = f"""
    SELECT state, count(*) AS counties, {sql.CASE_AGGREGATES},
        min(date) AS oldest_date, max(date) AS newest_date
    FROM (SELECT DISTINCT ON (county_id) * FROM case_reports
          WHERE state IS NOT NULL AND date IS NOT NULL AND confirmed_cases IS NOT NULL
          ORDER BY date DESC, confirmed_cases DESC, deaths DESC NULLS LAST, state DESC)
    GROUP BY state
"""
