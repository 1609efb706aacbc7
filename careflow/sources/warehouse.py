"""Warehouse tables: typed reads from landed Parquet or from a database."""

from __future__ import annotations

import os
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.schemas import FEED_SCHEMA, WAREHOUSE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table with its fixed schema; columns come by name."""
    schema = FEED_SCHEMA if name == "external_visit" else WAREHOUSE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """A warehouse table straight from a database, cast to its fixed schema.

    With ``partition_column`` and bounds, Spark issues ``num_partitions``
    range queries in parallel instead of one single-connection scan.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    df = reader.load()
    schema = WAREHOUSE_SCHEMAS.get(table.split(".")[-1].lower())
    if schema is None:
        return df
    lowered = {c.lower(): c for c in df.columns}
    return df.select(
        *[F.col(lowered[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


@dataclass(frozen=True)
class Warehouse:
    """The star schema the measure reads, as lazy DataFrames."""

    encounter: DataFrame
    diagnosis_event: DataFrame
    patient: DataFrame
    care_team: DataFrame
    calendar_day: DataFrame
    age_dim: DataFrame
    department: DataFrame
    coverage: DataFrame
    provider: DataFrame
    diagnosis_code: DataFrame
    value_set: DataFrame

    @classmethod
    def from_dir(cls, spark: SparkSession, root: str) -> Warehouse:
        return cls(**{name: read_table(spark, root, name) for name in WAREHOUSE_SCHEMAS})

    def replace(self, **tables: DataFrame) -> Warehouse:
        fields = {name: getattr(self, name) for name in WAREHOUSE_SCHEMAS}
        fields.update(tables)
        return Warehouse(**fields)


def land_tables(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    out_dir: str,
    *,
    names: Iterable[str] | None = None,
) -> dict[str, str]:
    """Writes typed tables as Parquet under ``out_dir``, replacing old copies.

    Encounters are partitioned by arrival month key.  Each file then covers one
    month of date keys, so date-bounded stages skip the files of other months by
    their statistics.  Returns the written paths.
    """
    written = {}
    for name in names or tables:
        df = tables[name]
        path = table_path(out_dir, name)
        if name == "encounter":
            month = (F.col("start_date_key") / 100).cast("int")
            # A session may overwrite only the partitions at hand; months that are gone must go here too.
            writer = df.withColumn("start_month_key", month).write.option("partitionOverwriteMode", "static")
            writer.mode("overwrite").partitionBy("start_month_key").parquet(path)
        else:
            df.write.mode("overwrite").parquet(path)
        written[name] = path
    return written
