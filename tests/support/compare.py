"""Compare results as multisets of rows and run the reference SQL."""

from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from gazette import expected_sql, schemas


def to_rows(result: DataFrame | pa.Table | list[dict]) -> list[dict]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else list(result)


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples (nulls last) for comparison with a literal."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(row.values()) for row in to_rows(selected_df)),
        key=lambda row: [(v is None, v) for v in row],
    )


def _to_comparable(value):
    if isinstance(value, float):
        return float(f"{value:.12g}")
    if isinstance(value, dict):
        return tuple(
            sorted(
                (name, _to_comparable(field_value))
                for name, field_value in value.items()
            )
        )
    return tuple(map(_to_comparable, value)) if isinstance(value, list) else value


def assert_same_rows(actual, expected) -> None:
    actual_counts, expected_counts = (
        Counter(map(_to_comparable, to_rows(result))) for result in (actual, expected)
    )
    missing, extra = (
        sorted(rows, key=str)[:2]
        for rows in (expected_counts - actual_counts, actual_counts - expected_counts)
    )
    assert not missing and not extra, f"missing {missing}\nextra {extra}"


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


class ReferenceDatabase:
    """In-memory DuckDB database loaded from the Parquet tables in a directory."""

    def __init__(self, data_dir: str):
        self.connection = duckdb.connect(config={"threads": 2})
        self.connection.sql("SET TimeZone = 'UTC'")
        for name in schemas.TABLE_SCHEMAS:
            self.replace(name, pq.read_table(f"{data_dir}/{name}.parquet"))

    def replace(self, name: str, rows: pa.Table) -> None:
        self.connection.register("new_rows", rows)
        self.connection.sql(f"CREATE OR REPLACE TABLE {name} AS FROM new_rows")

    def sql(self, query: str) -> pa.Table:
        return self.connection.sql(query).to_arrow_table()

    def result(self, name: str) -> pa.Table:
        return self.sql(expected_sql.build_query(name))
