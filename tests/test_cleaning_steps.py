"""The list of cleaning steps, duplicates and pay by stage, on made-up rows worked out by hand."""

from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wageline.operators import cleaning as C
from wageline.operators import warehouse as W
from wageline.plans.clean_queries import renamed_sick_pay

LANDED = ("row_seq long, source_file string, fiscal_year string, name string, department string, base_pay string, "
          "sick_and_vacation_payouts string, sick_vacation_payouts string, _id string")
ROWS = [(0, "a", "2021", "ANN", "Fire", "10.005", "1", None, None), (1, "a", "2021", " ann", "fire ", "$10.005", "1.00", None, None),
        (2, "a", "2021", "Ann", "Fire", "7", "", None, None), (3, "a", "2021", "Bo", "N/A", "TBD", "-2.5", None, None),
        (4, "b", "2023", "Ann", "Fire", "20", None, "5", "x"), (5, "b", "2023", "Ann", "Fire", "20", None, "$5.00", "x"),
        (6, "b", "2023", "Cy", "Fire", "-3", None, "junk", "y")]


@pytest.fixture(scope="module")
def files(spark):
    return C.yearly_files(spark.createDataFrame(ROWS, LANDED))


def test_a_step_of_the_callers_own(files):
    plain = {r.row_seq: r for r in C.clean_table(C.clean(files)).collect()}
    at = 1 + C.CLEANING_STEPS.index(C.RENAME_HEADERS)
    added = C.clean_table(C.clean(files, (*C.CLEANING_STEPS[:at], renamed_sick_pay, *C.CLEANING_STEPS[at:])))
    found = {r.row_seq: r for r in added.collect()}
    assert sorted(plain) == [0, 2, 3, 4, 5, 6] and sorted(found) == [0, 2, 3, 4, 6]
    assert {n: found[n].sick_and_vacation_payouts for n in found} == {0: 1, 2: 0, 3: Decimal("-2.5"), 4: 5, 6: 0}
    assert plain[4].sick_and_vacation_payouts is None and plain[4].sick_vacation_payouts == "5"
    assert all(found[n][c] == plain[n][c] for n in (0, 2, 3) for c in added.columns)


def test_a_step_may_stand_anywhere(files):
    only_fire = lambda done: replace(done, rows=done.rows.where("department = 'Fire'"))
    last = C.clean_table(C.clean(files, (*C.CLEANING_STEPS, only_fire)))
    first = C.clean_table(C.clean(files, (only_fire, *C.CLEANING_STEPS)))
    assert sorted(r.row_seq for r in last.collect()) == [0, 2, 4, 5, 6]
    assert sorted(r.row_seq for r in first.collect()) == [0, 2, 4, 5, 6]


def test_underscores_are_spaces_only_where_said(files):
    assert C.header_names(files)["b"]["base_pay"] == "base_pay"
    assert C.header_names(files)["b"]["_id"] == "id"
    assert C.header_names(C.yearly_files(files.rows.select("source_file", "row_seq", "base_pay")), spaced=False)["a"] == {
        "base_pay": "basepay"}


def test_two_columns_cannot_get_one_name(files):
    with pytest.raises(ValueError, match="would both be 'name'"):
        files.rename({"a": {"department": "name"}})


@pytest.mark.parametrize("row_hash", [F.xxhash64, lambda *columns: F.lit(1)])
def test_duplicates_are_compared_whole(files, row_hash):
    found = C.duplicate_rows(C.cleaned_rows(files), row_hash).collect()
    assert [tuple(r) for r in found] == [(1, 0, 2021)]


def test_pay_by_stage(files):
    clean = C.clean_table(C.clean(files), C.COPIES)
    found = {(r.fiscal_year, r.column): tuple(r)[2:] for r in W.pay_by_stage(W.loader_rows(clean, C.COPIES), C.COPIES).collect()}
    amounts = lambda *values: tuple(map(Decimal, values))
    # Landed, duplicate, clean, skipped, fact: 10.005 is 10.01 in cents, and Ann's second row of 2021 is skipped.
    assert found == {(2021, "base_pay"): amounts("27.02", "10.01", "17.01", "7", "10.01"),
                     (2021, "sick_and_vacation_payouts"): amounts("-0.5", "1", "-1.5", "0", "-1.5"),
                     (2023, "base_pay"): amounts("37", "0", "37", "20", "17")}


def test_amounts_and_whether_they_are_stated_come_from_one_reading(spark, capsys):
    # Made-up pay rows: an amount, junk, a blank and nothing.
    landed = spark.createDataFrame([(n, "f", "2021", pay) for n, pay in enumerate(["$12.50", "TBD", "", None])],
                                   "row_seq long, source_file string, fiscal_year string, base_pay string")
    steps = [C.parse_stated_amounts if step is C.parse_amounts else step for step in C.CLEANING_STEPS]
    rows = C.cleaned_rows(C.yearly_files(landed), steps)
    assert [(float(r.base_pay), r.stated.base_pay, r.stated.overtime) for r in rows.orderBy("row_seq").collect()] == \
        [(12.5, True, False), (0, False, False), (0, False, False), (0, False, False)]
    capsys.readouterr()
    rows.explain()
    assert capsys.readouterr().out.count("regexp_extract(") == 1
