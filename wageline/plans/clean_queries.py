"""Cleaning and warehouse-load jobs over a folder holding ``landed_pay``.

Each ``*_query(spark, folder)`` reads the landed yearly rows of ``folder``
(and, for the incremental load and the audit, the stored warehouse tables)
and runs one job. Jobs that publish write under the session's shared
working folder (``spark.checkpoint.dir``) and return what they wrote, read
back, so the returned rows are the published ones.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wageline.operators import cleaning as C
from wageline.operators import warehouse as W
from wageline.operators.audit import WAREHOUSE_AUDIT_SQL, warehouse_audit
from wageline.schemas import (
    CLEAN_COLUMNS, FACT_MONEY, FACT_MONEY_COLUMNS, HEADER_ALIASES, LITERAL_HEADER_ALIASES, MONEY_COLUMNS, TEXT_KEYS,
)
from wageline.session import run_dir, shared_dir
from wageline.sources.csv_files import csv_round_trip
from wageline.sources.tables import Warehouse, landed_pay
from wageline.sources.warehouse_store import (
    publish, published_loads, read_load, read_published, replaced_amounts, violations, write_audited, write_load,
)

log = logging.getLogger(__name__)

CLEAN_TEXT_COLUMNS = ("name", "department", "job_title", "sick_vacation_payouts", "bargaining_unit")


def _files(spark: SparkSession, folder: str) -> C.YearlyFiles:
    return C.yearly_files(landed_pay(spark, folder))


def clean_null_tokens_query(spark, folder):
    return C.null_token_rows(landed_pay(spark, folder))


def clean_headers_query(spark, folder):
    return C.header_table(spark, C.header_names(_files(spark, folder)))


def clean_strip_query(spark, folder):
    return C.stripped_rows(landed_pay(spark, folder))


def clean_title_case_query(spark, folder):
    return C.cleaned_rows(_files(spark, folder)).select("row_seq", *TEXT_KEYS)


def clean_parse_money_query(spark, folder):
    return C.cleaned_rows(_files(spark, folder)).select("row_seq", "fiscal_year", *MONEY_COLUMNS)


def clean_dedup_query(spark, folder):
    return C.duplicate_rows(C.cleaned_rows(_files(spark, folder)))


def write_clean_table(spark: SparkSession, files: C.YearlyFiles, out: str, steps=C.CLEANING_STEPS) -> DataFrame:
    """Clean the files and write the clean table under ``out``; returns it read back.

    The written rows keep the number of their copies, so the duplicates of
    every year are counted without another pass over the landed rows.
    """
    C.clean_table(C.clean(files, steps), C.COPIES).write.mode("overwrite").parquet(f"{out}/clean")
    dropped = spark.read.parquet(f"{out}/clean").groupBy("fiscal_year").agg(F.sum(F.col(C.COPIES) - 1).alias("n"))
    for r in dropped.orderBy("fiscal_year").collect():
        log.info("fiscal year %s: %d duplicate rows dropped", r["fiscal_year"], r["n"])
    return read_clean_table(spark, out)


def read_clean_table(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/clean").drop(C.COPIES)


def transform_clean_query(spark, folder):
    return write_clean_table(spark, _files(spark, folder), run_dir(spark, "transform_clean"))


def renamed_sick_pay(files: C.YearlyFiles) -> C.YearlyFiles:
    """Makes sick_vacation_payouts count as the money column that it is, in files that lack that one."""
    old, new = "sick_vacation_payouts", "sick_and_vacation_payouts"
    lacking = files.has.get(old, frozenset()) - files.has.get(new, frozenset())
    return files.rename({file: {old: new} for file in lacking})


def clean_with_added_step_query(spark, folder):
    """The clean table if renamed sick pay counts as money, by one more step after the headers' own."""
    at = 1 + C.CLEANING_STEPS.index(C.RENAME_HEADERS)
    steps = (*C.CLEANING_STEPS[:at], renamed_sick_pay, *C.CLEANING_STEPS[at:])
    clean = write_clean_table(spark, _files(spark, folder), run_dir(spark, "transform_clean"), steps)
    absent = [F.lit(None).cast("string").alias(c) for c in CLEAN_COLUMNS if c not in clean.columns]
    return clean.select("*", *absent).select(*CLEAN_COLUMNS)


def money_parse_quarantine_query(spark, folder):
    """Quarantined money values, written beside the clean table."""
    files, out = _files(spark, folder), run_dir(spark, "transform_clean")
    write_clean_table(spark, files, out)
    C.money_quarantine(files).write.mode("overwrite").parquet(f"{out}/money_quarantine")
    return spark.read.parquet(f"{out}/money_quarantine")


def clean_table_roundtrip_query(spark, folder):
    clean = C.transform_clean(landed_pay(spark, folder))
    return csv_round_trip(spark, clean, f"{run_dir(spark, 'clean_csv')}/clean_csv",
                          text_as_empty=[c for c in CLEAN_TEXT_COLUMNS if c in clean.columns])


def _clean(spark, folder) -> DataFrame:
    return C.transform_clean(landed_pay(spark, folder))


def _members(spark, folder) -> DataFrame:
    """Employee-years of all cleaned rows. Whole-row duplicates add no member and come after the row they repeat."""
    return W.employee_years(W.loader_rows(C.cleaned_rows(_files(spark, folder))))


def dim_departments_query(spark, folder):
    return W.department_members(_members(spark, folder))


def dim_job_titles_query(spark, folder):
    return W.job_title_members(_members(spark, folder))


def dim_fiscal_years_query(spark, folder):
    return W.fiscal_year_members(W.employee_years(W.loader_rows(_clean(spark, folder))))


def dim_employees_query(spark, folder):
    return W.employee_members(_members(spark, folder))


def fact_first_wins_query(spark, folder):
    shared_dir(spark)
    rows = W.loader_rows(_clean(spark, folder)).select("row_seq", *W.EMPLOYEE_KEY, "fiscal_year").checkpoint()
    return W.skipped_facts(rows, W.key_counts(rows))


def stage_row_counts_query(spark, folder):
    """Rows per fiscal year at each stage: landed, duplicates, clean, facts kept and skipped."""
    clean = C.clean_table(C.clean(_files(spark, folder)), C.COPIES)
    keys = W.loader_rows(clean, C.COPIES).groupBy(*W.EMPLOYEE_KEY, "fiscal_year").agg(
        F.sum(C.COPIES).alias("landed"), F.count(F.lit(1)).alias("clean"))
    return keys.groupBy("fiscal_year").agg(
        F.sum("landed").alias("landed_rows"), (F.sum("landed") - F.sum("clean")).alias("duplicate_rows"),
        F.sum("clean").alias("clean_rows"), F.count(F.lit(1)).alias("fact_rows"),
        (F.sum("clean") - F.count(F.lit(1))).alias("skipped_rows"))


def pay_reconciliation_query(spark, folder):
    """What each stage leaves out of every money column's yearly total."""
    clean = C.clean_table(C.clean(_files(spark, folder)), C.COPIES)
    return W.pay_by_stage(W.loader_rows(clean, C.COPIES), C.COPIES)


def load_batch(spark: SparkSession, clean: DataFrame, root: str, known: dict | None = None) -> dict:
    """Add one clean batch to the warehouse published under ``root``, which it starts if there is none.

    Only new members and facts are written, audited and published; stored rows
    never change. ``known`` are violations that the warehouse had before.
    Returns the load_id, the rows read and the rows added to each table.
    """
    staged = f"{root}/batches/{uuid.uuid4().hex}"
    W.employee_years(W.loader_rows(clean)).write.parquet(staged)
    ey = spark.read.parquet(staged)
    before = None if published_loads(spark, root) is None else read_published(spark, root)
    tables = W.new_rows(before.as_dict(), ey) if before else W.warehouse_tables(ey).tables()
    load_id = write_audited(spark, tables, root, known)
    added = {name: table.count() for name, table in read_load(spark, root, load_id).as_dict().items()}
    read = ey.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    log.info("load %s published: %d rows read, %d facts kept", load_id, read, added["compensation"])
    return {"load_id": load_id, "rows_read": read, **added}


def restate_warehouse(spark: SparkSession, landed: DataFrame, old_root: str, new_root: str) -> DataFrame:
    """Publish under ``new_root`` the warehouse of ``old_root`` as newly landed rows correct and extend it.

    An amount that a landed row states replaces the stored one if they differ;
    blanks and junk state nothing. Members and facts that the warehouse lacks
    are added, and no id changes. Replaced amounts join those of earlier
    corrections in the table ``replaced_amounts``; the ones of this load are
    returned. The old warehouse stays as it is, also if this load fails.
    """
    steps = [C.parse_stated_amounts if step is C.parse_amounts else step for step in C.CLEANING_STEPS]
    rows = C.cleaned_rows(C.yearly_files(landed), steps)
    W.employee_years(W.loader_rows(rows, C.STATED), C.STATED).write.parquet(f"{new_root}/batch")
    ey = spark.read.parquet(f"{new_root}/batch")
    old = read_published(spark, old_root)
    W.restated_facts(old.as_dict(), ey, C.STATED).write.parquet(f"{new_root}/restated")
    restated = spark.read.parquet(f"{new_root}/restated")
    earlier = replaced_amounts(spark, old_root)
    (earlier.unionByName(restated) if earlier else restated).write.parquet(f"{new_root}/replaced_amounts")
    kept = old.as_dict() | {"compensation": W.corrected_facts(old.compensation, restated)}
    added = W.new_rows(old.as_dict(), ey)
    write_audited(spark, {name: table.unionByName(added[name]) for name, table in kept.items()}, new_root, violations(old))
    return restated


def load_warehouse_from_clean(spark: SparkSession, clean: DataFrame, root: str) -> Warehouse:
    """Build, audit and publish the warehouse of one clean table under ``root``."""
    load_batch(spark, clean, root)
    return read_published(spark, root)


def load_by_file(spark: SparkSession, deduped: DataFrame, root: str) -> DataFrame:
    """Load clean rows file by file, in order of their smallest row_seq, each load adding what is new.

    Returns one row per source_file with the rows it brought and what it added.
    """
    files = deduped.groupBy("source_file").agg(F.min("row_seq").alias("first")).orderBy("first").collect()
    report, facts = [], 0
    for order, file in enumerate(files, 1):
        batch = deduped.where(F.col("source_file") == file["source_file"])
        n = load_batch(spark, batch.drop("source_file"), root)
        facts += n["compensation"]
        report.append((file["source_file"], order, n["rows_read"], n["departments"], n["job_titles"],
                       n["employees"], n["compensation"], facts))
    return spark.createDataFrame(report, "source_file string, load_order int, rows_read bigint, "
                                         "departments_added bigint, job_titles_added bigint, "
                                         "employees_added bigint, facts_added bigint, facts_total bigint")


def _load(spark, folder, aliases):
    out = run_dir(spark, "load_warehouse")
    clean = write_clean_table(spark, _files(spark, folder), out, C.cleaning_steps(aliases))
    wh = load_warehouse_from_clean(spark, clean, f"{out}/warehouse")
    return W.facts_from_tables(wh.departments, wh.job_titles, wh.employees, wh.compensation)


def load_warehouse_query(spark, folder):
    return _load(spark, folder, HEADER_ALIASES)


def load_warehouse_literal_aliases_query(spark, folder):
    return _load(spark, folder, LITERAL_HEADER_ALIASES)


def warehouse_load_by_file_query(spark, folder):
    """What each yearly file adds to a warehouse that starts empty."""
    out = run_dir(spark, "load_by_file")
    C.clean_table(C.clean(_files(spark, folder)), "source_file").write.partitionBy("source_file").parquet(f"{out}/clean")
    return load_by_file(spark, spark.read.parquet(f"{out}/clean"), f"{out}/warehouse")


def incremental_load_query(spark, folder):
    """Facts that the landed rows add to a copy of the stored warehouse, which is published with them added."""
    root = f"{run_dir(spark, 'incremental_load')}/warehouse"
    stored = Warehouse.read(spark, folder)
    publish(spark, root, write_load(stored.as_dict(), root))
    loaded = load_batch(spark, _clean(spark, folder), root, violations(stored))
    wh, added = read_published(spark, root), read_load(spark, root, loaded["load_id"])
    return W.facts_from_tables(wh.departments, wh.job_titles, wh.employees, added.compensation)


def restated_facts_query(spark, folder):
    """Amounts that the landed rows state differently from the stored warehouse."""
    return W.restated_facts(Warehouse.read(spark, folder).as_dict(),
                            W.employee_years(W.loader_rows(_clean(spark, folder))))


def restate_warehouse_query(spark, folder):
    """Stored facts that the landed rows correct, as they stand in the corrected warehouse."""
    out = run_dir(spark, "restate_warehouse")
    publish(spark, f"{out}/stored", write_load(Warehouse.read(spark, folder).as_dict(), f"{out}/stored"))
    restated = restate_warehouse(spark, landed_pay(spark, folder), f"{out}/stored", f"{out}/corrected")
    facts = read_published(spark, f"{out}/corrected").compensation.withColumnRenamed("id", "compensation_id")
    return facts.join(restated, "compensation_id", "left_semi").select(
        "compensation_id", "fiscal_year", *FACT_MONEY_COLUMNS)


def warehouse_audit_query(spark, folder):
    wh = Warehouse.read(spark, folder)
    return warehouse_audit(wh.departments, wh.job_titles, wh.fiscal_years, wh.employees, wh.compensation)


# ---------------------------------------------------------------------------
# Reference SQL over a table named landed_pay. Its patterns and tokens are
# stated anew, so that an error in those of the Spark expressions shows.
# ---------------------------------------------------------------------------

# White space at either end; a decimal numeral; texts that mean a missing value.
_SPACE = (r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
          r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+")
_STRIP = rf"^{_SPACE}|{_SPACE}$"
_NUM = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_TOKENS = ["", *"#N/A|#N/A N/A|#NA|-1.#IND|-1.#QNAN|-NaN|-nan|1.#IND|1.#QNAN|<NA>|N/A|NA|NULL|NaN|None|n/a|nan|null".split("|")]


# Raw header columns of landed_pay, in table order.
LANDED_RAW_COLUMNS = (
    "name", "department", "job_title_as_of_123121", "job_title_as_of_123122",
    "job_title_as_of_123123", "job_title_as_of_123124", "total_cash_compensation", "base_pay",
    "overtime", "sick_and_vacation_payouts", "sick_vacation_payouts", "other_cash_compensation",
    "defined_contribution_plan_contributions_city_paid", "medical_dental_vision",
    "retirement_contributions_normal_cost_city_paid", "long_term_disability_life_medicare",
    "misc_employment_related_costs", "bargaining_unit",
)
# Clean money column <- landed column.
_MONEY_SOURCES = (
    ("total_cash_compensation", "total_cash_compensation"),
    ("base_pay", "base_pay"),
    ("overtime", "overtime"),
    ("sick_and_vacation_payouts", "sick_and_vacation_payouts"),
    ("other_cash_compensation", "other_cash_compensation"),
    ("defined_contribution_city_paid", "defined_contribution_plan_contributions_city_paid"),
    ("medical_dental_vision", "medical_dental_vision"),
    ("retirement_contributions_city_paid", "retirement_contributions_normal_cost_city_paid"),
    ("long_term_disability_life_medicare", "long_term_disability_life_medicare"),
    ("misc_employment_related_costs", "misc_employment_related_costs"),
)
_TOKEN_LIST = ", ".join("'" + t.replace("'", "''") + "'" for t in _TOKENS)


def _tok(x):
    return f"(CASE WHEN {x} IN ({_TOKEN_LIST}) THEN NULL ELSE {x} END)"


def _st(x):
    return f"regexp_replace({x}, '{_STRIP}', '', 'g')"


def _title(x):
    return (f"array_to_string(list_transform(regexp_extract_all({x}, '\\p{{L}}+|\\P{{L}}+'), "
            f"lambda w: CASE WHEN regexp_matches(w, '^\\p{{L}}') THEN upper(w[1]) || lower(w[2:]) "
            f"ELSE w END), '')")


def _money_text(x):
    return _st(f"replace(replace({x}, ',', ''), '$', '')")


def _money(x):
    return (f"(CASE WHEN regexp_full_match({_money_text(x)}, '{_NUM}') "
            f"THEN CAST({_money_text(x)} AS DECIMAL(38,10)) END)")


_JOB = "COALESCE(" + ", ".join(c for c in LANDED_RAW_COLUMNS if c.startswith("job_title")) + ")"
_PRESENCE = ",\n".join(f"bool_or({raw} IS NOT NULL) OVER (PARTITION BY source_file) AS has_{clean}"
                       for clean, raw in _MONEY_SOURCES)
_CLEAN_MONEY = ",\n".join(
    f"CASE WHEN has_{clean} THEN COALESCE({_money(_st(_tok(raw)))}, 0) END AS {clean}"
    for clean, raw in _MONEY_SOURCES)
_DATA_COLS = ("fiscal_year, name, department, job_title, " + ", ".join(c for c, _ in _MONEY_SOURCES)
              + ", sick_vacation_payouts, bargaining_unit")

CLEANED_ROWS_SQL = f"""
SELECT row_seq, source_file, CAST({_st(_tok('fiscal_year'))} AS INTEGER) AS fiscal_year,
       {_title(_st(_tok('name')))} AS name,
       {_title(_st(_tok('department')))} AS department,
       {_title(_st(_tok(_JOB)))} AS job_title,
       {_CLEAN_MONEY},
       {_st(_tok('sick_vacation_payouts'))} AS sick_vacation_payouts,
       {_st(_tok('bargaining_unit'))} AS bargaining_unit
FROM (SELECT *, {_PRESENCE} FROM landed_pay) p
"""

CLEAN_NULL_TOKENS_SQL = ("SELECT row_seq, source_file, fiscal_year, "
                         + ", ".join(f"{_tok(c)} AS {c}" for c in LANDED_RAW_COLUMNS) + " FROM landed_pay")

CLEAN_STRIP_SQL = ("SELECT row_seq, source_file, fiscal_year, "
                   + ", ".join(f"{_st(_tok(c))} AS {c}" for c in LANDED_RAW_COLUMNS) + " FROM landed_pay")

CLEAN_TITLE_CASE_SQL = f"SELECT row_seq, name, department, job_title FROM ({CLEANED_ROWS_SQL}) c"

CLEAN_PARSE_MONEY_SQL = (f"SELECT row_seq, fiscal_year, " + ", ".join(c for c, _ in _MONEY_SOURCES)
                         + f" FROM ({CLEANED_ROWS_SQL}) c")

TRANSFORM_CLEAN_SQL = f"""
SELECT MIN(row_seq) AS row_seq, {_DATA_COLS}
FROM ({CLEANED_ROWS_SQL}) c GROUP BY source_file, {_DATA_COLS}
"""

CLEAN_TABLE_ROUNDTRIP_SQL = f"""
SELECT row_seq, fiscal_year, COALESCE(name, '') AS name, COALESCE(department, '') AS department,
       COALESCE(job_title, '') AS job_title, {", ".join(c for c, _ in _MONEY_SOURCES)},
       COALESCE(sick_vacation_payouts, '') AS sick_vacation_payouts,
       COALESCE(bargaining_unit, '') AS bargaining_unit
FROM ({TRANSFORM_CLEAN_SQL}) t
"""

CLEAN_DEDUP_SQL = f"""
SELECT row_seq, duplicate_of, fiscal_year FROM (
  SELECT row_seq, fiscal_year, MIN(row_seq) OVER (PARTITION BY source_file, {_DATA_COLS}) AS duplicate_of
  FROM ({CLEANED_ROWS_SQL}) c) d
WHERE row_seq <> duplicate_of
"""

MONEY_PARSE_QUARANTINE_SQL = "\nUNION ALL\n".join(f"""
SELECT row_seq, fiscal_year, '{clean}' AS "column", v AS raw_value FROM (
  SELECT row_seq, CAST({_st(_tok('fiscal_year'))} AS INTEGER) AS fiscal_year, {_st(_tok(raw))} AS v
  FROM landed_pay) q
WHERE v IS NOT NULL AND v <> '' AND NOT regexp_full_match({_money_text('v')}, '{_NUM}')"""
                                                  for clean, raw in _MONEY_SOURCES)

_LOADER = f"""
SELECT row_seq, {_st("COALESCE(name, '')")} AS name, COALESCE(department, '') AS department,
       COALESCE(job_title, '') AS job_title, fiscal_year, {", ".join(c for c, _ in _MONEY_SOURCES)}
FROM ({TRANSFORM_CLEAN_SQL}) t
"""

DIM_DEPARTMENTS_SQL = f"SELECT department, MIN(row_seq) AS first_row_seq FROM ({_LOADER}) l GROUP BY department"
DIM_JOB_TITLES_SQL = f"SELECT job_title, MIN(row_seq) AS first_row_seq FROM ({_LOADER}) l GROUP BY job_title"
DIM_FISCAL_YEARS_SQL = f"SELECT fiscal_year AS year, COUNT(*) AS clean_rows FROM ({_LOADER}) l GROUP BY fiscal_year"
DIM_EMPLOYEES_SQL = f"""
SELECT name, department, job_title, MIN(row_seq) AS first_row_seq, COUNT(DISTINCT fiscal_year) AS years
FROM ({_LOADER}) l GROUP BY name, department, job_title
"""

FACT_FIRST_WINS_SQL = f"""
SELECT row_seq, kept_row_seq, fiscal_year FROM (
  SELECT row_seq, fiscal_year,
         MIN(row_seq) OVER (PARTITION BY name, department, job_title, fiscal_year) AS kept_row_seq
  FROM ({_LOADER}) l) f
WHERE row_seq <> kept_row_seq
"""


def _facts_sql(literal: bool) -> str:
    renamed = []
    for clean, _ in _MONEY_SOURCES:
        fact = {"defined_contribution_city_paid": "defined_contribution_plan_contributions",
                "retirement_contributions_city_paid": "retirement_contributions_normal_cost"}.get(clean, clean)
        src = "NULL" if literal and clean != fact else clean
        renamed.append(f"CAST({src} AS DECIMAL(12,2)) AS {fact}")
    return f"""
SELECT name, department, job_title, fiscal_year, {", ".join(renamed)}
FROM (SELECT *, row_number() OVER (PARTITION BY name, department, job_title, fiscal_year ORDER BY row_seq) AS rn
      FROM ({_LOADER}) l) f
WHERE rn = 1
"""


LOAD_WAREHOUSE_SQL = _facts_sql(literal=False)
LOAD_WAREHOUSE_LITERAL_ALIASES_SQL = _facts_sql(literal=True)

STAGE_ROW_COUNTS_SQL = f"""
WITH landed AS (SELECT CAST(fiscal_year AS INTEGER) AS fiscal_year, COUNT(*) AS landed_rows
                FROM landed_pay GROUP BY 1),
     clean AS (SELECT fiscal_year, COUNT(*) AS clean_rows FROM ({TRANSFORM_CLEAN_SQL}) t GROUP BY 1),
     facts AS (SELECT fiscal_year, COUNT(*) AS fact_rows FROM ({LOAD_WAREHOUSE_SQL}) f GROUP BY 1)
SELECT landed.fiscal_year, landed_rows, landed_rows - COALESCE(clean_rows, 0) AS duplicate_rows,
       COALESCE(clean_rows, 0) AS clean_rows, COALESCE(fact_rows, 0) AS fact_rows,
       COALESCE(clean_rows, 0) - COALESCE(fact_rows, 0) AS skipped_rows
FROM landed LEFT JOIN clean ON landed.fiscal_year = clean.fiscal_year
            LEFT JOIN facts ON landed.fiscal_year = facts.fiscal_year
"""

_DROPPED_OR_KEPT = f"""
SELECT row_seq, fiscal_year, {", ".join(c for c, _ in _MONEY_SOURCES)},
       row_number() OVER (PARTITION BY name, department, job_title, fiscal_year ORDER BY row_seq) = 1 AS kept
FROM ({_LOADER}) l
"""

PAY_RECONCILIATION_SQL = "\nUNION ALL\n".join(f"""
SELECT landed.fiscal_year, '{fact}' AS "column", landed_total, landed_total - clean_total AS duplicate_total, clean_total,
       clean_total - fact_total AS skipped_total, fact_total
FROM (SELECT fiscal_year, SUM(ROUND({clean}, 2)) AS landed_total FROM ({CLEANED_ROWS_SQL}) c
      WHERE {clean} IS NOT NULL GROUP BY 1) landed
JOIN (SELECT fiscal_year, SUM(ROUND({clean}, 2)) AS clean_total,
             COALESCE(SUM(ROUND({clean}, 2)) FILTER (WHERE kept), 0) AS fact_total
      FROM ({_DROPPED_OR_KEPT}) k GROUP BY 1) rest USING (fiscal_year)"""
                                                for clean, fact in FACT_MONEY.items())

# In 2023's file sick pay has another name; here it counts as money under the usual one.
CLEAN_WITH_ADDED_STEP_SQL = TRANSFORM_CLEAN_SQL.replace("FROM landed_pay", """FROM (
  SELECT * REPLACE (CASE WHEN new_name THEN sick_vacation_payouts ELSE sick_and_vacation_payouts END AS sick_and_vacation_payouts,
                    CASE WHEN NOT new_name THEN sick_vacation_payouts END AS sick_vacation_payouts)
  FROM (SELECT *, bool_or(sick_vacation_payouts IS NOT NULL) OVER (PARTITION BY source_file)
                  AND NOT bool_or(sick_and_vacation_payouts IS NOT NULL) OVER (PARTITION BY source_file) AS new_name
        FROM landed_pay))""")

_STATED = {FACT_MONEY[clean]: f"CAST({_money(_st(_tok(f'p.{raw}')))} AS DECIMAL(12,2))" for clean, raw in _MONEY_SOURCES}
RESTATE_WAREHOUSE_SQL = f"""
WITH batch AS (
  SELECT {_st("COALESCE(c.name, '')")} AS name, COALESCE(c.department, '') AS department,
         COALESCE(c.job_title, '') AS job_title, c.fiscal_year, c.row_seq,
         {", ".join(f"{amount} AS new_{fact}" for fact, amount in _STATED.items())}
  FROM ({CLEANED_ROWS_SQL}) c JOIN landed_pay p ON c.row_seq = p.row_seq),
first_stated AS (
  SELECT * FROM batch
  QUALIFY row_number() OVER (PARTITION BY name, department, job_title, fiscal_year ORDER BY row_seq) = 1),
stored AS (
  SELECT f.*, e.name, d.name AS department, t.title AS job_title
  FROM compensation f JOIN employees e ON f.employee_id = e.id
  JOIN departments d ON e.department_id = d.id JOIN job_titles t ON e.job_title_id = t.id
  QUALIFY row_number() OVER (PARTITION BY e.name, d.name, t.title, f.fiscal_year ORDER BY f.id) = 1)
SELECT id AS compensation_id, fiscal_year,
       {", ".join(f"CASE WHEN new_{f} <> COALESCE({f}, 0) THEN new_{f} ELSE {f} END AS {f}" for f in FACT_MONEY_COLUMNS)}
FROM stored JOIN first_stated USING (name, department, job_title, fiscal_year)
WHERE {" OR ".join(f"COALESCE(new_{f} <> COALESCE({f}, 0), FALSE)" for f in FACT_MONEY_COLUMNS)}
"""
