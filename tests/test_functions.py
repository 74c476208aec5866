"""Column expressions checked against Python's own string rules on small built rows."""

import string
import time
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wageline.functions.headers import clean_header_name, map_headers
from wageline.functions.money import parse_money
from wageline.functions.text import null_tokens, strip_ws, title_case


def one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "s string")


def test_strip_removes_unicode_white_space(spark):
    values = ["\ta\n", " a　", " a b ", "\x1ca\x1f", "   ", None, "a"]
    got = [r[0] for r in one_col(spark, values).select(strip_ws(F.col("s"))).collect()]
    assert got == ["a", "a", "a b", "a", "", None, "a"]


def test_title_case_examples(spark):
    values = ["O'NEIL,PAT", "3rd shift", "POLICE OFFICER II", "JOSÉ ñu", "diaz-roy", "mcdonald", None, ""]
    got = [r[0] for r in one_col(spark, values).select(title_case(F.col("s"))).collect()]
    assert got == ["O'Neil,Pat", "3Rd Shift", "Police Officer Ii", "José Ñu", "Diaz-Roy", "Mcdonald", None, ""]


LATIN = st.text(alphabet=string.ascii_letters + string.digits + " ,.'-\t\náéíóúñçÉÑ", max_size=30)


@settings(max_examples=25, deadline=None)
@given(st.lists(LATIN, min_size=1, max_size=20))
def test_title_and_strip_agree_with_python(spark, values):
    rows = one_col(spark, values).select(title_case(F.col("s")), strip_ws(F.col("s"))).collect()
    assert [r[0] for r in rows] == [v.title() for v in values]
    assert [r[1] for r in rows] == [v.strip() for v in values]


def test_null_tokens_are_exact(spark):
    values = ["N/A", " N/A", "n/a", "NA", "none", "None", "", "nan", "x"]
    got = [r[0] for r in one_col(spark, values).select(null_tokens(F.col("s"))).collect()]
    assert got == [None, " N/A", None, None, "none", None, None, None, "x"]


@pytest.mark.parametrize("text,expected", [
    ("$1,234.50", Decimal("1234.5")), ("-$500", Decimal("-500")), ("$ 12.00", Decimal("12")),
    ("1.2797e+05", Decimal("127970")), ("1e3", Decimal("1000")), (".5", Decimal("0.5")),
    ("(500)", None), ("-", None), ("TBD", None), ("1d", None), ("nan", None), ("inf", None),
    ("12,34.5.6", None), (None, None),
])
def test_parse_money(spark, text, expected):
    got = one_col(spark, [text]).select(parse_money(F.col("s"))).collect()[0][0]
    assert got == expected


def test_header_names():
    assert clean_header_name("Job Title (as of 12/31/21)") == "job_title_as_of_123121"
    assert clean_header_name("Defined Contribution Plan Contributions - City Paid") == \
        "defined_contribution_plan_contributions_city_paid"
    assert clean_header_name("Sick & Vacation Payouts") == "sick_vacation_payouts"
    assert clean_header_name("A - B") == "a_b"
    mapping = map_headers(["Name", "Job Title (as of 12/31/22)", "Retirement Contributions (Normal Cost) - City Paid",
                           "fiscalyear"])
    assert list(mapping.values()) == ["name", "job_title", "retirement_contributions_city_paid", "fiscal_year"]


def test_colliding_headers_fail():
    with pytest.raises(ValueError):
        map_headers(["Base Pay", "base pay"])


def test_strip_takes_time_in_proportion_to_the_text(spark):
    text = "a" + " " * 400_000 + "b"
    start = time.monotonic()
    assert one_col(spark, [text]).select(strip_ws(F.col("s"))).collect()[0][0] == text
    assert time.monotonic() - start < 20
