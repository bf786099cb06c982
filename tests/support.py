"""Test helpers for building input tables and comparing results."""

from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from meterwise.columns import MEASURES
from meterwise.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us"),
}


@contextmanager
def setting(spark, key, value):
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


@contextmanager
def executed_plans(spark):
    """Yield a list that is populated on exit with the final plan of each query run in the block."""
    store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_recent_executions() -> list:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        recent = store.executionsList(max(store.executionsCount() - 50, 0), 50)
        return [recent.apply(i) for i in range(recent.size())]

    previous_ids = {execution.executionId() for execution in get_recent_executions()}
    yield plans
    for execution in get_recent_executions():
        if execution.executionId() not in previous_ids:
            nodes = store.planGraph(execution.executionId()).allNodes()
            plans.append([nodes.apply(i).desc() for i in range(nodes.size())])


def to_arrow_table(table_name, rows) -> pa.Table:
    """Convert tuples to an Arrow table using the schema of the named input table."""
    columns = (column.split() for column in SCHEMAS[table_name].split(", "))
    schema = pa.schema((name, _ARROW_TYPES[data_type]) for name, data_type in columns)
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir, **tables) -> str:
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            to_arrow_table(table_name, rows), table_path(data_dir, table_name)
        )
    return str(data_dir)


def make_raw_reading(
    reading_id, meter_id, ts, power=1.0, delay=timedelta(minutes=5), **overrides
) -> tuple:
    """Build a ``meter_readings`` row; ``overrides`` replace individual string fields."""
    defaults = {
        "date_text": f"{ts:%d/%m/%Y}",
        "time_text": f"{ts:%H:%M:%S}",
        **dict(zip(MEASURES, map(str, (power, 0.1, 240.0, 4.2, 0.0, 1.0, 17.0)))),
    }
    return (reading_id, meter_id, ts + delay, *(defaults | overrides).values())


def day(offset: float) -> datetime:
    """Return the timestamp ``offset`` days after Sunday, 1 January 2023."""
    return datetime(2023, 1, 1) + timedelta(days=offset)


def spark_to_pandas(df, *sort_cols) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas, with timezone-naive UTC timestamps."""
    result = _strip_timezones(df.toArrow()).to_pandas()
    return (
        result.sort_values(list(sort_cols), ignore_index=True) if sort_cols else result
    )


def run_sql(sql, data_dir) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(table_path(data_dir, table_name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def sql_to_pandas(sql, data_dir, *sort_cols) -> pd.DataFrame:
    return (
        run_sql(sql, data_dir)
        .to_pandas()
        .sort_values(list(sort_cols), ignore_index=True)
    )


def assert_matches_sql(df, sql, data_dir) -> None:
    assert_same_table(df.toArrow(), run_sql(sql, data_dir))


def assert_same_rows(actual, expected) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal schemas and rows, ignoring row order and comparing floats to nine digits."""
    actual, expected = _strip_timezones(actual), _strip_timezones(expected)
    assert [_field_signature(field) for field in actual.schema] == [
        _field_signature(field) for field in expected.schema
    ]
    assert [c.null_count for c in actual.columns] == [
        c.null_count for c in expected.columns
    ]
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual), _to_sorted_pandas(expected), rtol=1e-9, atol=1e-11
    )


def pairwise_auc(labels, scores) -> float:
    """Return the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    negatives = scores[labels == 0]
    return (
        np.mean(
            [np.sign(score - negatives).mean() + 1 for score in scores[labels == 1]]
        )
        / 2
    )


def _field_signature(field: pa.Field) -> tuple:
    return field.name, (
        [field.type.value_type] if pa.types.is_list(field.type) else field.type
    )


def _strip_timezones(table: pa.Table) -> pa.Table:
    return table.cast(
        pa.schema(
            (
                field.with_type(pa.timestamp("us"))
                if pa.types.is_timestamp(field.type)
                else field
            )
            for field in table.schema
        )
    )


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    fields = [field for field in table.schema if not pa.types.is_list(field.type)]
    sort_fields = sorted(fields, key=lambda field: pa.types.is_floating(field.type))
    result = table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pandas()
    # Cast integers to strings so they are compared exactly, without the float tolerance.
    return result.astype(
        {field.name: str for field in fields if pa.types.is_integer(field.type)}
    )
