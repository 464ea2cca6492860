"""DataFrame helpers for Parquet inputs, literal tables and row counts."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from deskpulse.functions.sql import Scalar, literal
from deskpulse.sources.schemas import TABLE_SCHEMAS, to_ddl


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence[Scalar]], columns: Mapping[str, str]
) -> DataFrame:
    """Build a small DataFrame from Python rows using a SQL ``VALUES`` clause.

    Unlike ``createDataFrame``, this needs no Python worker and its size is known to the optimizer.
    """
    values = [f"({', '.join(map(literal, row))})" for row in rows]
    placeholder = f"({', '.join(['NULL'] * len(columns))})"
    select_list = ", ".join(
        f"CAST({name} AS {data_type}) AS {name}" for name, data_type in columns.items()
    )
    values_clause = (
        f"VALUES {', '.join(values) or placeholder} AS given({', '.join(columns)})"
    )
    return spark.sql(f"SELECT {select_list} FROM {values_clause} WHERE {bool(values)}")


def collect_as_literal_table(df: DataFrame) -> DataFrame:
    """Collect ``df`` to the driver and embed it in downstream query plans. It must be guaranteed to be small."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its ``table_name`` and row count (``n_rows``)."""
    return union_all(
        df.selectExpr(f"{literal(name)} AS table_name", "count(*) AS n_rows")
        for name, df in tables.items()
    )
