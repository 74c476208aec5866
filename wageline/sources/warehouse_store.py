"""The stored warehouse: five Parquet tables that loads append to and that change together.

Every row carries the ``load_id`` of the load that brought it. A load is
audited after its rows are written; only then does its id join the small table
``loads``. Readers take the rows of listed loads, so they see all five tables
of a load or none, and a load that fails or stops leaves the warehouse as it was.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wageline.operators.audit import warehouse_audit
from wageline.schemas import FACT_MONEY_COLUMNS
from wageline.sources.tables import Warehouse

TABLE_COLUMNS = {
    "departments": {"id": "bigint", "name": "string"},
    "job_titles": {"id": "bigint", "title": "string"},
    "fiscal_years": {"year": "int"},
    "employees": {"id": "bigint", "name": "string", "department_id": "bigint", "job_title_id": "bigint"},
    "compensation": {"id": "bigint", "employee_id": "bigint", "fiscal_year": "int",
                     **dict.fromkeys(FACT_MONEY_COLUMNS, "decimal(12,2)")},
}


class AuditFailed(RuntimeError):
    """Raised when a load would break an integrity rule."""


def write_load(tables: dict[str, DataFrame], root: str) -> str:
    """Append the rows of a load, not yet visible to readers; returns its load_id."""
    load_id = uuid.uuid4().hex
    for name, columns in TABLE_COLUMNS.items():
        (tables[name].select(*[F.col(c).cast(kind) for c, kind in columns.items()], F.lit(load_id).alias("load_id"))
         .write.mode("append").partitionBy("load_id").parquet(f"{root.rstrip('/')}/{name}"))
    return load_id


def _stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    kinds = TABLE_COLUMNS[name] | {"load_id": "string"}
    schema = ", ".join(f"{column} {kind}" for column, kind in kinds.items())
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}")


def read_load(spark: SparkSession, root: str, load_id: str) -> Warehouse:
    """The rows that one load brought, published or not."""
    return Warehouse(**{name: _stored(spark, root, name).where(F.col("load_id") == load_id).drop("load_id")
                        for name in TABLE_COLUMNS})


def published_loads(spark: SparkSession, root: str) -> DataFrame | None:
    """The ids of all published loads, or None before the first."""
    return _read_if_written(spark, f"{root.rstrip('/')}/loads")


def replaced_amounts(spark: SparkSession, root: str) -> DataFrame | None:
    """Every amount that a correcting load replaced, with the new one; None if there was no such load."""
    return _read_if_written(spark, f"{root.rstrip('/')}/replaced_amounts")


def _read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_published(spark: SparkSession, root: str) -> Warehouse:
    """The warehouse as its published loads make it."""
    loads = published_loads(spark, root)
    if loads is None:
        raise FileNotFoundError(f"no published warehouse under {root}")
    return Warehouse(**{name: _stored(spark, root, name).join(loads, "load_id", "left_semi").drop("load_id")
                        for name in TABLE_COLUMNS})


def publish(spark: SparkSession, root: str, load_id: str) -> None:
    """Let readers see a load. One small file appears as a whole, so a stop leaves the load in or out."""
    spark.createDataFrame([(load_id,)], "load_id string").coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/loads")


def violations(wh: Warehouse) -> dict[str, int]:
    """Violations of each integrity rule."""
    return {r["rule"]: r["violations"] for r in warehouse_audit(
        wh.departments, wh.job_titles, wh.fiscal_years, wh.employees, wh.compensation).collect()}


def write_audited(spark: SparkSession, tables: dict[str, DataFrame], root: str, known: dict[str, int] | None = None) -> str:
    """Append new rows, audit them together with the published ones, and publish them only if every rule holds.

    ``known`` are violations that the warehouse had before; more are an error.
    """
    load_id = write_load(tables, root)
    warehouse = read_load(spark, root, load_id)
    if published_loads(spark, root) is not None:
        before = read_published(spark, root).as_dict()
        warehouse = Warehouse(**{name: before[name].unionByName(table) for name, table in warehouse.as_dict().items()})
    broken = {rule: n for rule, n in violations(warehouse).items() if n > (known or {}).get(rule, 0)}
    if broken:
        raise AuditFailed(f"load {load_id} not published: {broken}")
    publish(spark, root, load_id)
    return load_id
