"""Dashboard reports as DataFrame functions.

Each report takes the rows it reads explicitly: most read the filtered view,
the two trend reports read the unfiltered view. Department-level results are
computed from one partially aggregated pass (one row per department or per
year and department leaves each task), and ranking happens on that small
table, so no report shuffles raw rows more than once. Reports of counts and sums
also take rows that stand for several records: ``record_count`` then says for how many.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wageline.functions.display import fixed_decimals, whole_dollars
from wageline.operators.quantiles import approx_quantiles, exact_quantiles
from wageline.operators.ranking import SUM_TYPE, group_sums, rows_of_top_groups, top_groups, top_k
from wageline.plans.views import Filters, apply_filters, keeps
from wageline.session import run_dir, shared_dir


def _records(rows: DataFrame):
    """The number of records that a group's rows stand for."""
    return F.coalesce(F.sum("record_count"), F.lit(0)) if "record_count" in rows.columns else F.count(F.lit(1))


def _mean(total: str, count: str):
    return F.when(F.col(count) > 0, F.col(total).cast("double") / F.col(count))


def _share(part: str, whole: str):
    """100 * part / whole as a double; null when whole is 0."""
    return F.try_divide(F.lit(100.0) * F.col(part).cast("double"),
                        F.when(F.col(whole) != 0, F.col(whole).cast("double")))


def kpi_totals(filtered: DataFrame) -> DataFrame:
    """One row: exact sum of total_comp, its mean per record, and the record count."""
    return (filtered.agg(F.sum("total_comp").cast(SUM_TYPE).alias("total_comp_sum"),
                         _records(filtered).alias("record_count"))
            .select("total_comp_sum", _mean("total_comp_sum", "record_count").alias("avg_total_comp"),
                    "record_count"))


def _pick_top(sums: DataFrame, by: list[str]) -> DataFrame:
    """Per ``by`` group of a department-sum table: the largest department (ties to the
    smaller name), its sum, and the share of the group's sum."""
    return (sums.groupBy(*by)
            .agg(F.min_by(F.struct("department", "department_total"),
                          F.struct((-F.col("department_total")).alias("neg"), F.col("department"))).alias("_top"),
                 F.sum("department_total").cast(SUM_TYPE).alias("_all"))
            .where(F.col("_top").isNotNull())
            .select(*by, F.col("_top.department").alias("department"),
                    F.col("_top.department_total").alias("department_total"),
                    _share("_top.department_total", "_all").alias("share_pct")))


def kpi_top_department(filtered: DataFrame) -> DataFrame:
    """The department with the largest total_comp and its percent of the total; no row if empty."""
    return _pick_top(group_sums(filtered, "department", "total_comp", "department_total"), [])


def department_summary(filtered: DataFrame) -> DataFrame:
    """Per department: record count, mean and total compensation, largest total first."""
    return (filtered.groupBy("department")
            .agg(_records(filtered).alias("employee_count"),
                 F.sum("total_comp").cast(SUM_TYPE).alias("total_compensation"))
            .select("department", "employee_count",
                    _mean("total_compensation", "employee_count").alias("avg_compensation"),
                    "total_compensation")
            .orderBy(F.col("total_compensation").desc(), F.col("department")))


def top10_departments(filtered: DataFrame, k: int = 10) -> DataFrame:
    """The k departments with the largest total_comp, listed ascending as the chart draws them."""
    best = top_k(group_sums(filtered, "department", "total_comp"), "department", "total_comp", k)
    return best.orderBy(F.col("total_comp").asc(), F.col("department").desc())


def trend_top5_total(view: DataFrame, k: int = 5) -> DataFrame:
    """Yearly total_comp of the k departments with the largest all-time total.

    One pass aggregates (fiscal_year, department); the all-time ranking is
    then derived from that small table instead of re-reading the view.
    """
    yearly = view.groupBy("fiscal_year", "department").agg(
        F.sum("total_comp").cast(SUM_TYPE).alias("total_comp"))
    best = top_groups(yearly, "department", "total_comp", k)
    return yearly.join(F.broadcast(best), "department", "left_semi").select(
        "fiscal_year", "department", "total_comp")


def trend_avg(view: DataFrame) -> DataFrame:
    """Mean total_comp per (fiscal_year, department); the year as text."""
    return (view.groupBy("fiscal_year", "department")
            .agg(F.sum("total_comp").alias("_s"), F.count(F.lit(1)).alias("_c"))
            .select(F.col("fiscal_year").cast("string").alias("fiscal_year"), "department",
                    _mean("_s", "_c").alias("avg_total_comp")))


def pay_mix_top5(filtered: DataFrame, k: int = 5) -> DataFrame:
    """Base pay, benefits and overtime sums of the k departments with the most base pay."""
    mix = filtered.groupBy("department").agg(
        F.sum("base_pay").cast(SUM_TYPE).alias("base_pay"),
        F.sum("total_benefits").cast(SUM_TYPE).alias("benefits"),
        F.sum("overtime").cast(SUM_TYPE).alias("overtime"))
    return top_k(mix, "department", "base_pay", k)


def p99_threshold(filtered: DataFrame, p: float = 0.99) -> DataFrame:
    """One row (or none when empty): ``n`` and the exact linearly interpolated p-quantile."""
    return exact_quantiles(filtered, "total_comp", [p], rule="linear", names=["threshold"])


def outliers_above_p99(filtered: DataFrame, p: float = 0.99) -> DataFrame:
    """Filtered rows strictly above the exact p-quantile of total_comp, largest first.

    The threshold is a one-row table, broadcast to every task.
    """
    threshold = p99_threshold(filtered, p).select("threshold")
    return (filtered.crossJoin(F.broadcast(threshold))
            .where(F.col("total_comp").cast("double") > F.col("threshold"))
            .select("name", "department", "job_title", "base_pay", "overtime", "total_comp")
            .orderBy(F.col("total_comp").desc()))


def p99_by_department(filtered: DataFrame, p: float = 0.99) -> DataFrame:
    """Per department: the exact linearly interpolated p-quantile of total_comp."""
    return exact_quantiles(filtered, "total_comp", [p], group_cols=["department"], rule="linear",
                           names=["threshold"])


def department_pay_bands(filtered: DataFrame, width: int = 10_000) -> DataFrame:
    """Records per department and band of total compensation, for a histogram.

    A band starts at a multiple of ``width`` and includes it; bands without records are absent.
    """
    start = (F.floor(F.col("total_comp") / width) * width).cast("long")
    return filtered.groupBy("department", start.alias("band_start")).agg(
        F.count(F.lit(1)).alias("record_count"))


def outliers_by_department(filtered: DataFrame, p: float = 0.99) -> DataFrame:
    """Filtered rows strictly above their own department's exact p-quantile."""
    thresholds = p99_by_department(filtered, p).select("department", "threshold")
    return (filtered.join(thresholds, "department")
            .where(F.col("total_comp").cast("double") > F.col("threshold"))
            .select("name", "department", "job_title", "fiscal_year", "total_comp", "threshold"))


def _box_quartiles(rows: DataFrame, approx: bool, rank_error: float = 0.001) -> DataFrame:
    if approx:
        return approx_quantiles(rows, "total_comp", [0.25, 0.5, 0.75], ["department"],
                                rank_error=rank_error, names=["q1", "median", "q3"])
    return exact_quantiles(rows, "total_comp", [0.25, 0.5, 0.75], ["department"], rule="hazen",
                           names=["q1", "median", "q3"])


def _box_rows(filtered: DataFrame, k: int) -> DataFrame:
    return rows_of_top_groups(filtered, "department", "total_comp", k)


def _fenced(q: DataFrame) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return q.select("*", (F.col("q1") - F.lit(1.5) * iqr).alias("_lf"),
                    (F.col("q3") + F.lit(1.5) * iqr).alias("_uf"))


def _box_stats(filtered: DataFrame, k: int, approx: bool, rank_error: float = 0.001) -> DataFrame:
    rows = _box_rows(filtered, k)
    fences = _fenced(_box_quartiles(rows, approx, rank_error))
    x = F.col("total_comp").cast("double")
    whiskers = (rows.join(F.broadcast(fences.select("department", "_lf", "_uf")), "department")
                .groupBy("department")
                .agg(F.min(F.when(x >= F.col("_lf"), x)).alias("lower_whisker"),
                     F.max(F.when(x <= F.col("_uf"), x)).alias("upper_whisker"),
                     F.count(F.when((x < F.col("_lf")) | (x > F.col("_uf")), 1)).alias("outlier_count")))
    return (fences.join(whiskers, "department")
            .select("department", F.col("n").alias("record_count"), "q1", "median", "q3",
                    "lower_whisker", "upper_whisker", "outlier_count"))


def box_stats_top4(filtered: DataFrame, k: int = 4) -> DataFrame:
    """Box-plot statistics (Hazen quartiles, 1.5 IQR whiskers) of the k largest departments."""
    return _box_stats(filtered, k, approx=False)


def box_stats_top4_approx(filtered: DataFrame, k: int = 4, rank_error: float = 0.001) -> DataFrame:
    """Box-plot quartiles within ``rank_error * n`` ranks, and exact whiskers, in bounded memory."""
    return _box_stats(filtered, k, approx=True, rank_error=rank_error).drop("outlier_count")


def box_outlier_points(filtered: DataFrame, k: int = 4) -> DataFrame:
    """Rows of the k largest departments strictly beyond their department's box-plot fences."""
    rows = _box_rows(filtered, k)
    fences = _fenced(_box_quartiles(rows, approx=False)).select("department", "_lf", "_uf")
    x = F.col("total_comp").cast("double")
    return (rows.join(F.broadcast(fences), "department")
            .where((x < F.col("_lf")) | (x > F.col("_uf")))
            .select("name", "department", "job_title", "fiscal_year", "total_comp"))


def detail_ranked(filtered: DataFrame) -> DataFrame:
    """All filtered rows with name, department, title, base pay, overtime and total, largest first."""
    return (filtered.select("name", "department", "job_title", "base_pay", "overtime", "total_comp")
            .orderBy(F.col("total_comp").desc()))


def filter_domains(view: DataFrame) -> DataFrame:
    """The filter choices: distinct years (ascending) and departments (code point order)."""
    years = (view.select("fiscal_year").distinct()
             .select(F.lit("fiscal_year").alias("domain"), F.col("fiscal_year").alias("_k"),
                     F.lit(None).cast("string").alias("_s")))
    depts = (view.select("department").distinct()
             .select(F.lit("department").alias("domain"), F.lit(None).cast("int").alias("_k"),
                     F.col("department").alias("_s")))
    w = Window.partitionBy("domain").orderBy("_k", "_s")
    return (years.unionByName(depts)
            .select("domain", F.coalesce(F.col("_k").cast("string"), F.col("_s")).alias("value"),
                    F.row_number().over(w).cast("int").alias("position")))


def default_departments(view: DataFrame, k: int = 4) -> DataFrame:
    """The first k department names in code point order, with their position."""
    first = view.select("department").distinct().orderBy("department").limit(k)
    return first.select("department",
                        F.row_number().over(Window.orderBy("department")).cast("int").alias("position"))


def kpi_by_year(filtered_no_year: DataFrame) -> DataFrame:
    """kpi_totals for every year at once, plus a null-year row over all years.

    One pass aggregates per year; the all-years row is summed from the yearly
    rows, so the laws (years add up to the total) hold by construction.
    """
    yearly = filtered_no_year.groupBy("fiscal_year").agg(
        F.sum("total_comp").cast(SUM_TYPE).alias("total_comp_sum"),
        F.count(F.lit(1)).alias("record_count"))
    overall = yearly.agg(F.sum("total_comp_sum").cast(SUM_TYPE).alias("total_comp_sum"),
                         F.coalesce(F.sum("record_count"), F.lit(0)).cast("long").alias("record_count")
                         ).select(F.lit(None).cast("int").alias("fiscal_year"), "total_comp_sum", "record_count")
    return (yearly.unionByName(overall)
            .select("fiscal_year", "total_comp_sum",
                    _mean("total_comp_sum", "record_count").alias("avg_total_comp"), "record_count"))


def top_department_by_year(filtered_no_year: DataFrame) -> DataFrame:
    """Per year: the department with the largest total_comp and its share of that year."""
    sums = filtered_no_year.groupBy("fiscal_year", "department").agg(
        F.sum("total_comp").cast(SUM_TYPE).alias("department_total"))
    return _pick_top(sums, ["fiscal_year"]).select("fiscal_year", "department", "department_total",
                                                   "share_pct")


def department_summary_by_year(filtered_no_year: DataFrame) -> DataFrame:
    """Per (year, department): record count, mean and total compensation."""
    return (filtered_no_year.groupBy("fiscal_year", "department")
            .agg(F.count(F.lit(1)).alias("employee_count"),
                 F.sum("total_comp").cast(SUM_TYPE).alias("total_compensation"))
            .select("fiscal_year", "department", "employee_count",
                    _mean("total_compensation", "employee_count").alias("avg_compensation"),
                    "total_compensation"))


def kpi_cards_display(filtered: DataFrame) -> DataFrame:
    """The three KPI cards as display text: ``$1.98 Billion``, ``$265.7K``, name, ``5.4%``."""
    totals = kpi_totals(filtered).where(F.col("record_count") > 0)
    top = kpi_top_department(filtered)
    return totals.crossJoin(top).select(
        F.concat(F.lit("$"), fixed_decimals(F.col("total_comp_sum").cast("double") / F.lit(1e9), 2),
                 F.lit(" Billion")).alias("total_text"),
        F.concat(F.lit("$"), fixed_decimals(F.col("avg_total_comp") / F.lit(1e3), 1),
                 F.lit("K")).alias("avg_text"),
        F.col("department").alias("top_department"),
        F.concat(F.coalesce(fixed_decimals(F.col("share_pct"), 1), F.lit("nan")), F.lit("%")).alias("share_text"),
    )


#: Headings of report tables, and the columns shown there as whole dollars.
HEADINGS = {"name": "Name", "department": "Department", "job_title": "Job Title", "base_pay": "Base Pay", "overtime": "Overtime",
            "total_comp": "Total Compensation", "employee_count": "Employee Count",
            "avg_compensation": "Average Compensation", "total_compensation": "Total Compensation"}
DOLLARS = {"base_pay", "overtime", "total_comp", "avg_compensation", "total_compensation"}


def display_table(report: DataFrame, headings: dict[str, str] = HEADINGS) -> DataFrame:
    """A report as its page shows it: display headings, and amounts as ``$1,235``. Its order stays."""
    return report.select(*[(whole_dollars(F.col(c)) if c in DOLLARS else F.col(c)).alias(headings.get(c, c)) for c in report.columns])


def cash_total_mismatch(compensation: DataFrame) -> DataFrame:
    """Facts whose published total cash differs from the sum of its four cash parts."""
    def z(c):
        return F.coalesce(F.col(c), F.lit(0).cast("decimal(12,2)"))
    parts = (z("base_pay") + z("overtime") + z("sick_and_vacation_payouts")
             + z("other_cash_compensation")).cast("decimal(16,2)")
    return (compensation
            .select("id", "employee_id", "fiscal_year", "total_cash_compensation", parts.alias("parts_sum"))
            .select("*", (z("total_cash_compensation") - F.col("parts_sum")).cast("decimal(17,2)").alias("difference"))
            .where(F.col("difference") != 0))


#: Sums that reports need of every group of records.
SUMMED = ("base_pay", "overtime", "total_benefits", "total_comp")


def _summary(view: DataFrame, *by) -> DataFrame:
    return view.groupBy(*by).agg(F.count(F.lit(1)).alias("record_count"),
                                 *[F.sum(c).cast(SUM_TYPE).alias(c) for c in SUMMED])


def dashboard_cube(view: DataFrame, width: int = 10_000) -> DataFrame:
    """Counts and sums per year, department and band of total compensation.

    A band starts at a multiple of ``width``; records exactly on it are apart
    (``on_edge``), because the range filter includes both of its ends.
    """
    start = (F.floor(F.col("total_comp") / width) * width).cast("long")
    return _summary(view, "fiscal_year", "department", start.alias("band_start"), (F.col("total_comp") == start).alias("on_edge"))


def cube_rows(cube: DataFrame, filters: Filters, width: int = 10_000) -> DataFrame:
    """The cube's rows for a filter choice, whose bounds must be multiples of the cube's ``width``."""
    if any(bound is not None and bound % width for bound in (filters.lo, filters.hi)):
        raise ValueError(f"range {filters.lo} to {filters.hi} does not fall on bands of {width}")
    rows = apply_filters(cube, replace(filters, lo=None, hi=None))
    if filters.lo is not None:
        rows = rows.where(F.col("band_start") >= filters.lo)
    if filters.hi is not None:
        rows = rows.where((F.col("band_start") < filters.hi) | ((F.col("band_start") == filters.hi) & F.col("on_edge")))
    return rows


#: The reports that need nothing but counts and sums.
SUMMARY_REPORTS = {"kpi_totals": kpi_totals, "kpi_top_department": kpi_top_department, "pay_mix_top5": pay_mix_top5,
                   "top10_departments": top10_departments, "department_summary": department_summary}


def overview_page(spark: SparkSession, view: DataFrame, filters: Filters = Filters()) -> DataFrame:
    """The whole overview page for one filter choice, as one table whose ``section`` says what a row shows.

    ``kpi`` (totals, mean and the top department with its share), ``trend``
    (yearly totals of the five largest departments, whatever the filters),
    ``pay_mix``, ``top10``, ``box`` (box statistics of the four largest) and
    ``detail`` (every filtered record, whole). Columns that a section lacks are null.

    One aggregation of the view feeds the first four sections; the filtered
    records are written once for the other two.
    """
    folder = run_dir(spark, "overview")
    _summary(view, "fiscal_year", "department", keeps(filters).alias("chosen")).write.parquet(f"{folder}/summary")
    apply_filters(view, filters).write.parquet(f"{folder}/filtered")
    summary, filtered = spark.read.parquet(f"{folder}/summary"), spark.read.parquet(f"{folder}/filtered")
    chosen = summary.where("chosen")
    sections = {"kpi": kpi_totals(chosen).join(kpi_top_department(chosen), F.lit(True), "left").withColumnRenamed("total_comp_sum", "total_comp"),
                "trend": trend_top5_total(summary), "pay_mix": pay_mix_top5(chosen), "top10": top10_departments(chosen),
                "box": box_stats_top4(filtered), "detail": filtered}
    parts = [rows.withColumn("section", F.lit(name)) for name, rows in sections.items()]
    page = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    first = ["section", "fiscal_year", "department", "name", "job_title"]
    return page.select(*first, *[c for c in page.columns if c not in first])


def spend_change_drivers(view: DataFrame) -> DataFrame:
    """Each department's yearly change in total compensation, split into more records and more pay per record.

    ``headcount_effect`` is the change there would have been at the year
    before's mean pay, in cents with halves away from zero; ``pay_effect`` is the
    rest. All change of a department without records the year before is headcount.
    """
    shared_dir(view.sparkSession)
    yearly = view.groupBy("fiscal_year", "department").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_comp").cast(SUM_TYPE).alias("t")).checkpoint()
    years = yearly.select("fiscal_year").distinct()
    both = years.join(years.select((F.col("fiscal_year") + 1).alias("fiscal_year")), "fiscal_year")
    before = yearly.select((F.col("fiscal_year") + 1).alias("fiscal_year"), "department", F.col("n").alias("n0"), F.col("t").alias("t0"))
    changes = (yearly.join(before, ["fiscal_year", "department"], "full").join(both, "fiscal_year", "left_semi")
               .na.fill(0, ["n", "t", "n0", "t0"])
               .select("fiscal_year", "department", "n0", (F.col("n") - F.col("n0")).alias("record_change"),
                       (F.col("t") - F.col("t0")).cast(SUM_TYPE).alias("total_change"),
                       # Whole cents times records, so that division is exact.
                       (F.col("n") - F.col("n0")).cast("decimal(12,0)").alias("more"), (F.col("t0") * 100).cast("decimal(25,0)").alias("cents")))
    product = F.col("more") * F.col("cents")
    effect = F.signum(product).cast("decimal(1,0)") * F.call_function(
        "div", F.abs(product) * 2 + F.col("n0"), F.greatest(F.col("n0") * 2, F.lit(1))).cast("decimal(20,0)") / 100
    return (changes.withColumn("headcount_effect", F.when(F.col("n0") == 0, F.col("total_change")).otherwise(effect).cast(SUM_TYPE))
            .select("fiscal_year", "department", "record_change", "total_change", "headcount_effect",
                    (F.col("total_change") - F.col("headcount_effect")).cast(SUM_TYPE).alias("pay_effect")))


def workforce_moves(view: DataFrame) -> DataFrame:
    """People followed from one fiscal year to the next, by the departments they were in.

    A name is followed where exactly one row of each year has it; redacted and
    empty names are not. Yearly rows of a name are partially aggregated, so a
    name that thousands share costs no more than others.
    """
    yearly = (view.where(~F.col("name").isin("", "Name Withheld")).groupBy("name", "fiscal_year")
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.min(F.struct("department", "job_title", "total_comp")).alias("at"))
              .where("rows = 1"))
    before = yearly.select("name", (F.col("fiscal_year") + 1).alias("fiscal_year"), F.col("at").alias("was"))
    return (yearly.join(before, ["name", "fiscal_year"])
            .groupBy("fiscal_year", F.col("was.department").alias("from_department"),
                     F.col("at.department").alias("to_department"))
            .agg(F.count(F.lit(1)).alias("people"),
                 F.count_if(F.col("at.job_title") != F.col("was.job_title")).alias("title_changes"),
                 F.sum(F.col("at.total_comp") - F.col("was.total_comp")).cast("decimal(38,2)").alias("pay_change")))
