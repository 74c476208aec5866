"""The ETL chain: API page responses -> landed yearly files -> clean table -> warehouse.

Each stage reads only the previous stage's files and writes its own output
under a run folder; a stage whose output is already complete is skipped, so
re-running after a stop resumes where the chain stopped and produces the same
warehouse.

  landed/fiscal_year=YYYY/  CSV per year, headed by that year's record keys
                            (plus provenance columns __resource_id, __record_index)
  clean/                    the clean table (Parquet)
  warehouse/                the warehouse tables and the list of published loads
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wageline.functions.headers import clean_header_names
from wageline.operators import cleaning as C
from wageline.sources import odata as O
from wageline.sources.csv_files import read_csv_by_header, write_csv
from wageline.sources.warehouse_store import published_loads, read_published

log = logging.getLogger(__name__)

PROVENANCE = ("__resource_id", "__record_index")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def year_headers(records: DataFrame) -> dict[int, list[str]]:
    """Per fiscal year, the union of its record keys in order of first appearance."""
    keys = records.select("fiscal_year", "resource_id", "record_index",
                          F.posexplode(F.map_keys("fields")).alias("pos", "key"))
    first = keys.groupBy("fiscal_year", "key").agg(
        F.min(F.struct("resource_id", "record_index", "pos")).alias("_first"))
    out: dict[int, list] = {}
    for r in first.collect():
        out.setdefault(r["fiscal_year"], []).append((tuple(r["_first"]), r["key"]))
    return {y: [k for _, k in sorted(v)] for y, v in out.items()}


def land_records(spark: SparkSession, records: DataFrame, out: str,
                 headers: dict[int, list[str]] | None = None) -> dict[int, int]:
    """Write one CSV folder per fiscal year (replacing an earlier landing of that year).

    ``headers`` are those of ``year_headers``, if known already. Returns records landed per year.
    """
    headers = year_headers(records) if headers is None else headers
    counts = {r["fiscal_year"]: r["count"] for r in records.groupBy("fiscal_year").count().collect()}
    for year, keys in sorted(headers.items()):
        cols = [F.col("fields")[k].alias(k) for k in keys if k != "fiscal_year"]
        frame = records.where(F.col("fiscal_year") == year).select(
            *cols, F.col("fiscal_year").cast("string").alias("fiscal_year"),
            F.col("resource_id").alias(PROVENANCE[0]), F.col("record_index").cast("string").alias(PROVENANCE[1]))
        write_csv(frame, f"{out}/fiscal_year={year}")
        log.info("fiscal year %s: %d records landed", year, counts.get(year, 0))
    return counts


def read_landed(spark: SparkSession, landed: str) -> tuple[DataFrame, dict]:
    """Landed yearly folders as one table of raw text, each year read under its own header.

    Each year is one source file; row_seq orders rows by year, resource and
    record index.
    """
    fs_root = spark._jvm.org.apache.hadoop.fs.Path(landed)
    fs = fs_root.getFileSystem(spark._jsc.hadoopConfiguration())
    years = sorted(int(st.getPath().getName().split("=", 1)[1]) for st in fs.listStatus(fs_root)
                   if st.getPath().getName().startswith("fiscal_year="))
    raws = {year: read_csv_by_header(spark, f"{landed}/fiscal_year={year}") for year in years}
    index = F.col(PROVENANCE[1]).cast("long")
    sizes = reduce(DataFrame.unionByName, (
        raw.groupBy(F.lit(year).alias("_year"), F.col(PROVENANCE[0])).agg((F.max(index) + 1).alias("_n"))
        for year, raw in raws.items()))
    # Datasets follow each other without gaps, however many there are.
    earlier = Window.orderBy("_year", PROVENANCE[0]).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("_start", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    frames, headers = [], {}
    for year, raw in raws.items():
        source = f"fiscal_year={year}"
        header = [c for c in raw.columns if c not in PROVENANCE]
        headers[source] = header
        frames.append(raw.join(starts.where(F.col("_year") == year), PROVENANCE[0])
                      .select((F.col("_start") + index).alias("row_seq"), F.lit(source).alias("source_file"),
                              *[F.col(f"`{c}`") for c in header]))
    table = frames[0]
    for frame in frames[1:]:
        table = table.unionByName(frame, allowMissingColumns=True)
    return table, headers


def run_etl(spark: SparkSession, pages: DataFrame, catalog: DataFrame, root: str,
            aliases=None, stop_after: str | None = None):
    """Run (or resume) the chain under ``root``; returns the published warehouse.

    ``stop_after`` ('extract' or 'transform') ends the run after that stage,
    as a stop would.
    """
    from wageline.plans.clean_queries import load_warehouse_from_clean, read_clean_table, write_clean_table
    landed, clean_dir, wh_dir = f"{root}/landed", f"{root}/clean_stage", f"{root}/warehouse"
    if not _exists(spark, f"{root}/_EXTRACTED"):
        records = O.extract_landing(pages, catalog)
        headers = year_headers(records)
        # Keys that clean to one name would lose values on the way: fail before landing them.
        for keys in headers.values():
            clean_header_names(keys, aliases)
        land_records(spark, records, landed, headers)
        spark.createDataFrame([("done",)], "s string").write.mode("overwrite").text(f"{root}/_EXTRACTED")
    if stop_after == "extract":
        return None
    if not _exists(spark, f"{clean_dir}/clean/_SUCCESS"):
        # API keys have real spaces; an underscore in one is no space.
        write_clean_table(spark, C.yearly_files(*read_landed(spark, landed)), clean_dir, C.cleaning_steps(aliases, spaced=False))
    if stop_after == "transform":
        return None
    if published_loads(spark, wh_dir) is None:
        load_warehouse_from_clean(spark, read_clean_table(spark, clean_dir), wh_dir)
    return read_published(spark, wh_dir)


def etl_end_to_end_query(spark, folder):
    from wageline.operators.warehouse import facts_from_tables
    from wageline.session import run_dir
    from wageline.sources.tables import dataset_catalog, odata_pages
    wh = run_etl(spark, odata_pages(spark, folder), dataset_catalog(spark, folder), run_dir(spark, "etl"))
    return facts_from_tables(wh.departments, wh.job_titles, wh.employees, wh.compensation)
