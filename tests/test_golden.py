"""A seven-row payroll worked by hand through cleaning, loading, the view and the reports.

All names and amounts are made up for the test.
"""

import pytest
from pyspark.sql import functions as F

from wageline.operators import cleaning as C
from wageline.operators.warehouse import build_warehouse
from wageline.plans import reports as R
from wageline.plans.views import Filters, analytic_view, apply_filters
from wageline.schemas import LITERAL_HEADER_ALIASES
from wageline.sources.tables import Warehouse

H21 = ["Name", "Department", "Job Title (as of 12/31/21)", "Total Cash Compensation", "Base Pay", "Overtime",
       "Medical Dental Vision", "Defined Contribution Plan Contributions - City Paid", "fiscal_year"]
ROWS21 = [
    ["  O'NEIL,PAT ", "POLICE", "police officer II", "$120,000.50", "100,000.00", "20,000.50", "10,000.00", "1,000.00", "2021"],
    ["o'neil,pat", "Police", "POLICE OFFICER II", "120000.50", "100000", "20000.5", "10000", "1,000.00", "2021"],
    ["LEE,SAM", "FIRE", "Fire Captain", "510,000.00", "200,000.00", "310,000.00", "15,000.00", "", "2021"],
    ["Lee,Sam", "Fire", "Fire Captain", "5,000.00", "5,000.00", "", "", "", "2021"],
    ["DIAZ-ROY,ALEX", "N/A", "Intern", "800", "800", "(50.00)", "", "", "2021"],
]
H22 = ["Department", "Name", "Job Title (as of 12/31/22)", "Total Cash Compensation", "Base Pay",
       "Medical Dental Vision", "fiscal_year"]
ROWS22 = [
    ["Police", "O'Neil,Pat", "Police Sergeant", "140,000.00", "140,000.00", "11,000.00", "2022"],
    ["Fire", "Lee,Sam", "Fire Captain", "210,000.00", "210,000.00", "16,000.00", "2022"],
]


def landed(spark):
    cols = list(dict.fromkeys(H21 + H22))
    rows = []
    seq = 0
    for source, header, data in (("pay_2021.csv", H21, ROWS21), ("pay_2022.csv", H22, ROWS22)):
        for values in data:
            rec = dict(zip(header, values))
            rows.append([seq, source] + [rec.get(c) for c in cols])
            seq += 1
    schema = ", ".join(["row_seq bigint", "source_file string"] + [f"`{c}` string" for c in cols])
    return spark.createDataFrame(rows, schema), {"pay_2021.csv": H21, "pay_2022.csv": H22}


def warehouse(spark, aliases=None):
    df, headers = landed(spark)
    clean = C.clean_table(C.clean(C.yearly_files(df, headers), C.cleaning_steps(aliases)))
    loaded = build_warehouse(clean)
    return clean, loaded, Warehouse(loaded.departments, loaded.job_titles, loaded.fiscal_years,
                                    loaded.employees, loaded.compensation)


def test_counts_through_the_chain(spark):
    clean, loaded, _ = warehouse(spark)
    assert clean.count() == 6
    assert loaded.compensation.count() == 5
    assert sorted(r["name"] for r in loaded.departments.collect()) == ["", "Fire", "Police"]
    assert loaded.job_titles.count() == 4
    assert loaded.employees.count() == 4
    assert loaded.fiscal_years.count() == 2
    assert loaded.compensation.where((F.col("fiscal_year") == 2022) & F.col("overtime").isNull()).count() == 2


def test_view_rows(spark):
    _, _, wh = warehouse(spark)
    got = {(r["name"], r["fiscal_year"]): (r["department"], r["job_title"], float(r["overtime"]),
                                           float(r["total_benefits"]), float(r["total_comp"]))
           for r in analytic_view(wh).collect()}
    assert got == {
        ("O'Neil,Pat", 2021): ("Police", "Police Officer Ii", 20000.50, 11000.0, 131000.50),
        ("Lee,Sam", 2021): ("Fire", "Fire Captain", 310000.0, 15000.0, 525000.0),
        ("Diaz-Roy,Alex", 2021): ("", "Intern", 0.0, 0.0, 800.0),
        ("O'Neil,Pat", 2022): ("Police", "Police Sergeant", 0.0, 11000.0, 151000.0),
        ("Lee,Sam", 2022): ("Fire", "Fire Captain", 0.0, 16000.0, 226000.0),
    }


def test_literal_aliases_drop_the_benefit(spark):
    _, _, wh = warehouse(spark, LITERAL_HEADER_ALIASES)
    row = analytic_view(wh).where("name = \"O'Neil,Pat\" AND fiscal_year = 2021").collect()[0]
    assert (float(row["total_benefits"]), float(row["total_comp"])) == (10000.0, 130000.50)


def test_reports_on_default_filters(spark):
    _, _, wh = warehouse(spark)
    view = analytic_view(wh)
    filtered = apply_filters(view, Filters())
    k = R.kpi_totals(filtered).collect()[0]
    assert (float(k["total_comp_sum"]), k["avg_total_comp"], k["record_count"]) == (508800.50, 127200.125, 4)
    top = R.kpi_top_department(filtered).collect()[0]
    assert (top["department"], float(top["department_total"])) == ("Police", 282000.50)
    assert top["share_pct"] == pytest.approx(55.4246, abs=1e-4)
    assert R.p99_threshold(filtered).collect()[0]["threshold"] == pytest.approx(223750.0)
    assert [(r["name"], float(r["total_comp"])) for r in R.outliers_above_p99(filtered).collect()] == \
        [("Lee,Sam", 226000.0)]
    trend = {(r["fiscal_year"], r["department"]): float(r["total_comp"]) for r in R.trend_top5_total(view).collect()}
    assert trend[(2021, "Fire")] == 525000.0
    cards = R.kpi_cards_display(filtered).collect()[0]
    assert (cards["total_text"], cards["avg_text"], cards["share_text"]) == ("$0.00 Billion", "$127.2K", "55.4%")


def test_filters(spark):
    _, _, wh = warehouse(spark)
    view = analytic_view(wh)
    assert apply_filters(view, Filters(departments=())).count() == 4
    assert apply_filters(view, Filters(year=2022, departments=("Fire",))).count() == 1
    assert apply_filters(view, Filters(lo=None, hi=None)).count() == 5
