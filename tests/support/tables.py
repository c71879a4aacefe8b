"""Test helpers for converting small tables between Python, Parquet, DuckDB and Spark."""

from collections import Counter, namedtuple
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from peerlake import School, Store
from peerlake.schema import FEEDS, TABLES, get_ddl

NAMES = [*TABLES, *FEEDS]

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "date": pa.date32(),
}


def _arrow_schema(ddl):
    columns = [column.split() for column in ddl.split(", ")]
    return pa.schema([(name, _ARROW_TYPES[sql_type]) for name, sql_type in columns])


def _arrow_table(rows, ddl):
    schema = _arrow_schema(ddl)
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


ROW_TYPES = {
    name: namedtuple(name, _arrow_schema(get_ddl(name)).names) for name in NAMES
}


def make_df(spark, rows, ddl):
    """Create a DataFrame from tuples. `ddl` is a DDL schema or the name of a table or feed."""
    return spark.createDataFrame(
        _arrow_table(rows, get_ddl(ddl) if ddl in NAMES else ddl)
    )


def make_school(spark, **tables):
    """Create a School from the given rows, leaving the other tables empty."""
    dfs = {name: make_df(spark, rows, name) for name, rows in tables.items()}
    return School.empty(spark).with_tables(**dfs)


def write_folder(data_dir, tables):
    Path(data_dir).mkdir(exist_ok=True)
    for name in NAMES:
        pq.write_table(
            _arrow_table(tables.get(name, []), get_ddl(name)),
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)


def make_store(spark, tmp_path, **tables):
    """Create a Store seeded with the given rows."""
    return Store.create(
        spark, tmp_path / "store", write_folder(tmp_path / "source", tables)
    )


def write_inbox_file(inbox, name, rows):
    """Atomically add a Parquet file for a table or feed to the inbox directory."""
    inbox.mkdir(exist_ok=True)
    staging_path = inbox / "_arriving"
    pq.write_table(_arrow_table(rows, get_ddl(name)), staging_path)
    staging_path.rename(inbox / f"{len(list(inbox.iterdir()))}.parquet")


def read_folder(data_dir):
    """Read each table and feed into a list of named tuples."""
    return {
        name: [
            ROW_TYPES[name](**row)
            for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        ]
        for name in NAMES
    }


def run_sql(data_dir, sql):
    """Run a DuckDB query over a directory of Parquet tables and return (column names, rows)."""
    with duckdb.connect() as conn:
        for name in NAMES:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def in_order(df):
    return [tuple(row) for row in df.collect()]


def assert_rows(df, expected):
    """Assert that a DataFrame contains exactly the expected rows, in any order."""

    def count_rows(rows):
        return Counter(
            tuple(
                f"{value:.10g}" if isinstance(value, float) else value for value in row
            )
            for row in rows
        )

    actual_counts = count_rows(df.collect())
    expected_counts = count_rows(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, f"unexpected {extra[:5]}, missing {missing[:5]}"


def assert_school(school, tables):
    for name in TABLES:
        assert_rows(school.table(name), tables[name])


@contextmanager
def settings(spark, overrides):
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def executed_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()
