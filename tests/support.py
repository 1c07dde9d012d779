"""Shared test helpers."""

import os
from collections import defaultdict
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from alsoliked.sources.tables import SCHEMAS

RATING_SCHEMA = "user_id bigint, item_id bigint, rating double"


def data_folder(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_arrow_table(rows, schema: str) -> pa.Table:
    """Build an Arrow table from tuples and a Spark DDL schema string."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def make_df(spark: SparkSession, rows, schema: str = RATING_SCHEMA) -> DataFrame:
    """Build a JVM-backed DataFrame from tuples, so reading it does not start a Python worker."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def members(pairs) -> dict:
    """Group tuples by their first field and collect the second field into sets."""
    grouped = defaultdict(set)
    for key, value, *_ in pairs:
        grouped[key].add(value)
    return dict(grouped)


def executed_plan(rows: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    rows.collect()
    with redirect_stdout(StringIO()) as output:
        rows.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def collect_sorted(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    collected = (tuple(row) for row in rows.select(*columns or "*").collect())
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def collect_as_dict(rows: DataFrame, *columns: str) -> dict:
    """Collect the last column into a dict keyed by the others, which must form a unique key."""
    collected = collect_sorted(rows, *columns)
    result = {row[0] if len(row) == 2 else row[:-1]: row[-1] for row in collected}
    assert len(result) == len(collected), "a key occurs twice"
    return result


def write_files(directory: Path, contents: dict[str, str]) -> str:
    """Write text files without newline translation and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, text in contents.items():
        (directory / name).write_bytes(text.encode())
    return str(directory)


def read_output_lines(output_dir: str | Path) -> list[str]:
    """Read the lines of all part files under a directory, in file path order."""
    part_files = sorted(Path(output_dir).rglob("part-*"))
    return [
        line
        for path in part_files
        for line in path.read_bytes().decode().split("\n")[:-1]
    ]


def run_sql(data_dir: str, statement: str, tables=tuple(SCHEMAS)) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in tables:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(statement))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that tables are equal, ignoring row and column order and float rounding error."""
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not pa.types.is_floating(field.type) and not pa.types.is_nested(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-10, err_msg=name
            )
        elif pa.types.is_nested(actual_col.type):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
        else:
            assert actual_col.equals(expected_col.cast(actual_col.type)), name
