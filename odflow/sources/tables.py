"""Read the input tables, each stored as `<name>.parquet` in one folder."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from odflow.filesystem import Folder

DAY_COLUMNS = ("year", "month", "day")

PING_SCHEMA = (
    "caid string, utc_timestamp bigint, cve_ent int, cve_mun int, cvegeo string, "
    "latitude double, longitude double, horizontal_accuracy double, source_info string, "
    "year int, month int, day int"
)


def get_table_path(tables_dir: str, name: str) -> str:
    """Return the path of table `name` under `tables_dir`."""
    return f"{tables_dir}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table stored as either a single Parquet file or a folder of files."""
    return spark.read.parquet(get_table_path(tables_dir, name))


def partition_date() -> Column:
    """Return a ping's partition date, which may differ from the date of its timestamp."""
    return F.make_date(*DAY_COLUMNS)


def with_date(pings: DataFrame) -> DataFrame:
    """Add the partition date as `date`, the grouping key for all daily results."""
    return pings.withColumn("date", partition_date())


def read_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the `pings` table and add its partition date."""
    return with_date(read_table(spark, tables_dir, "pings"))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so its size is known and it needs no Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table with `schema`, or return an empty DataFrame if it does not exist."""
    empty_df = create_small_df(spark, [], schema)
    if not Folder(spark, path).exists():
        return empty_df
    return spark.read.schema(schema).parquet(path).select(empty_df.columns)
