"""Test helpers for building small tables and comparing results."""

import datetime
import math
import uuid
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom.queries.context import RUN_DATE
from barloom.sources.inputs import FEED_SCHEMAS, STATE_SCHEMAS

NAN = math.nan
TABLE_SCHEMAS = FEED_SCHEMAS | STATE_SCHEMAS


def day(offset: int) -> datetime.date:
    """Return the date ``offset`` days after the run date."""
    return RUN_DATE + datetime.timedelta(days=offset)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def create_arrow_table(rows, schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_tables(data_dir: Path, **rows) -> str:
    """Write every input table as Parquet and return the directory. Omitted tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(rows.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_bar(ticker: str, offset: int, close: float | None, **others) -> dict:
    """Build an OHLCV bar whose prices default to ``close`` unless overridden."""
    prices = dict.fromkeys(["open", "high", "low", "close", "adj_close"], close)
    return {"ticker": ticker, "date": day(offset), "volume": 100.0} | prices | others


def make_batch(
    ticker: str, batch_id: int, load_mode: str, *closes: tuple
) -> list[dict]:
    """Build a batch of raw price rows from (day offset, close) pairs in arrival order."""
    fetched_at = datetime.datetime(2025, 3, 27) + datetime.timedelta(
        minutes=25 * batch_id
    )
    metadata = {"batch_id": batch_id, "load_mode": load_mode, "fetched_at": fetched_at}
    return [
        make_bar(ticker, *pair, seq=seq, **metadata)
        for seq, pair in enumerate(closes, 1)
    ]


def generate_random_walk(
    ticker: str, n_bars: int, seed: int, momentum=0.0, last_day=-18
) -> list[dict]:
    """Generate daily bars whose returns follow an AR(1) process with coefficient ``momentum``."""
    rng = np.random.default_rng(seed)
    bars, close, daily_return = [], 1000.0, 0.0
    for offset in range(last_day - n_bars + 1, last_day + 1):
        daily_return = momentum * daily_return + rng.normal(0, 0.01)
        open_price = close
        close = round(close * (1 + daily_return), 1)
        high_low = {"high": max(open_price, close), "low": min(open_price, close)}
        bars.append(make_bar(ticker, offset, close, open=open_price, **high_low))
    return bars


def run_sql(sql: str, data_dir: str | None = None, **tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL over the input tables in ``data_dir`` and any additional Arrow tables."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS if data_dir else ():
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    table = table.select(columns or table.column_names)
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    return list(zip(*table.to_pydict().values()))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floating-point values are compared with a tolerance and must not be NaN.
    """
    tables = [t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)]
    actual_schema, expected_schema = (
        [(field.name, field.type) for field in table.schema] for table in tables
    )
    assert actual_schema == expected_schema
    assert len(tables[0]) == len(tables[1])

    float_columns = [
        name for name, data_type in expected_schema if pa.types.is_floating(data_type)
    ]
    sort_columns = sorted(tables[1].column_names, key=float_columns.__contains__)
    left, right = (
        table.sort_by([(name, "ascending") for name in sort_columns])
        for table in tables
    )
    for name in sort_columns:
        if name in float_columns:
            assert left[name].is_null() == right[name].is_null(), f"nulls of {name}"
            values = (table[name].drop_null().to_numpy() for table in (left, right))
            np.testing.assert_allclose(
                *values, rtol=1e-9, atol=1e-7, equal_nan=False, err_msg=name
            )
        else:
            assert left[name].to_pylist() == right[name].to_pylist(), name


def get_physical_plan(rows: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def shuffle_reads(spark: SparkSession):
    """Record the maximum shuffle records read by any task in each stage, with AQE and automatic
    broadcast joins disabled. The yielded list is populated when the block exits."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    max_records_per_stage = []
    conf_overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with session_settings(spark, conf_overrides):
            yield max_records_per_stage
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        tasks = store.taskList(stage_id, 0, 1_000)
        metrics = [tasks.apply(i).taskMetrics().get() for i in range(tasks.size())]
        max_records_per_stage.append(
            max((x.shuffleReadMetrics().recordsRead() for x in metrics), default=0)
        )
