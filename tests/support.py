"""Shared test helpers."""

import io
import math
import os
import re
import uuid
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagatlas.functions.tags import ANCHOR_TAG, TRACKED_TERMS
from tagatlas.sources.schemas import SCHEMAS

EPOCH = datetime(2021, 3, 1, tzinfo=UTC)
FAR_TIME_ZONE = {"spark.sql.session.timeZone": "Pacific/Chatham"}
LARGE_DATA_CONF = {
    "spark.tagatlas.broadcastBytes": -1,
    "spark.tagatlas.hotKeyRows": 20,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def get_sample_dir(name: str) -> str:
    """Return the path of the named sample dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``EPOCH``."""
    return EPOCH + timedelta(seconds=seconds)


def frame(spark: SparkSession, schema: str, records: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples. ``schema`` is a DDL string or an input table name."""
    return spark.createDataFrame(to_arrow_table(schema, records))


def to_arrow_table(schema: str, records: Iterable[tuple]) -> pa.Table:
    """Convert tuples to an Arrow table, which Spark can load without starting Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in records], arrow_schema
    )


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Append a Parquet file to each named input table in ``data_dir`` and return that directory."""
    for name, records in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            to_arrow_table(name, records), table_dir / f"{uuid.uuid4().hex}.parquet"
        )
    return str(data_dir)


def post(
    post_id: int,
    text: str | None,
    point: tuple = (None, None),
    second: float = 0,
    author: int = 1,
) -> tuple:
    """Build an English-language ``posts`` row whose ingestion time equals its event time."""
    return (
        post_id,
        timestamp_at(second),
        timestamp_at(second),
        author,
        text,
        "en",
        *point,
    )


def reference_clean_tags(text: str | None) -> list[str]:
    """Extract hashtags using a pure-Python implementation of the default cleaning rules."""
    tags = []
    for token in re.split("[ \r\n]", text or ""):
        if re.fullmatch("#[^…@]+", token) and not re.fullmatch(
            "(?is).*rt|#breaking|#watch", token
        ):
            tag = token[:-1] if token[-1] in ",.!?:-)" else token
            tags.append(ANCHOR_TAG if tag.lower() in TRACKED_TERMS else tag)
    return tags


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _row_sort_key(row: tuple) -> tuple:
    non_float_keys = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps normalized to UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = (map(_normalize_value, column.to_pylist()) for column in table.columns)
    return sorted(zip(*columns), key=_row_sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-15)
    return left == right


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match ``expected`` in any order, within floating-point tolerance."""
    actual = rows(result)
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        matches = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert matches, f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> int:
    """Assert that column names, types and rows match a DuckDB query, and return the row count."""
    actual = df.toArrow()
    expected = run_sql(query, data_dir)

    def get_dtypes(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).partition("[")[0]) for field in table.schema
        ]

    assert get_dtypes(actual) == get_dtypes(
        expected
    ), f"{get_dtypes(actual)} != {get_dtypes(expected)}"
    assert_rows(actual, rows(expected))
    return actual.num_rows


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> float:
    """Execute the DataFrame and sum the row counts of all shuffle stages in its final plan."""
    df.collect()
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    stages = re.findall(
        r"ShuffleQueryStage \((\d+)\).*rowCount=([\d.E+]+)", plan.getvalue()
    )
    return sum(map(float, dict(stages).values()))
