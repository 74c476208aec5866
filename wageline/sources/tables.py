"""Parquet tables of a data folder: the warehouse, the landed files and the API pages."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table ``<folder>/<name>.parquet`` (or a folder of part files)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Warehouse:
    """The five warehouse tables: four dimensions and the compensation fact."""

    departments: DataFrame
    job_titles: DataFrame
    fiscal_years: DataFrame
    employees: DataFrame
    compensation: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str, suffix: str = ".parquet") -> "Warehouse":
        base = folder.rstrip("/")
        return cls(*(spark.read.parquet(f"{base}/{t}{suffix}") for t in
                     ("departments", "job_titles", "fiscal_years", "employees", "compensation")))

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "departments": self.departments,
            "job_titles": self.job_titles,
            "fiscal_years": self.fiscal_years,
            "employees": self.employees,
            "compensation": self.compensation,
        }


def landed_pay(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_pay")


def dataset_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dataset_catalog")


def odata_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "odata_pages")
