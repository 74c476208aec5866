"""Column names, aliases and tokens shared by the cleaning, load and report jobs."""

from __future__ import annotations

# The ten money columns of the clean table, by their clean (canonical) names.
MONEY_COLUMNS = (
    "total_cash_compensation",
    "base_pay",
    "overtime",
    "sick_and_vacation_payouts",
    "other_cash_compensation",
    "defined_contribution_city_paid",
    "medical_dental_vision",
    "retirement_contributions_city_paid",
    "long_term_disability_life_medicare",
    "misc_employment_related_costs",
)

# Clean money column -> compensation fact column. Two benefit columns are
# renamed when loaded; the other eight keep their names.
FACT_MONEY = {
    "total_cash_compensation": "total_cash_compensation",
    "base_pay": "base_pay",
    "overtime": "overtime",
    "sick_and_vacation_payouts": "sick_and_vacation_payouts",
    "other_cash_compensation": "other_cash_compensation",
    "defined_contribution_city_paid": "defined_contribution_plan_contributions",
    "medical_dental_vision": "medical_dental_vision",
    "retirement_contributions_city_paid": "retirement_contributions_normal_cost",
    "long_term_disability_life_medicare": "long_term_disability_life_medicare",
    "misc_employment_related_costs": "misc_employment_related_costs",
}
FACT_MONEY_COLUMNS = tuple(FACT_MONEY.values())

# The five benefit columns of the compensation fact, summed into total_benefits.
BENEFIT_COLUMNS = (
    "defined_contribution_plan_contributions",
    "medical_dental_vision",
    "retirement_contributions_normal_cost",
    "long_term_disability_life_medicare",
    "misc_employment_related_costs",
)

# Header aliases applied after snake-casing. The first maps the repaired year
# header; the other two give the long benefit headers their canonical names.
HEADER_ALIASES = {
    "fiscalyear": "fiscal_year",
    "defined_contribution_plan_contributions_city_paid": "defined_contribution_city_paid",
    "retirement_contributions_normal_cost_city_paid": "retirement_contributions_city_paid",
}
# The original loader's effective alias map: its two benefit renames never
# match a snake-cased header, so only the year alias takes effect.
LITERAL_HEADER_ALIASES = {"fiscalyear": "fiscal_year"}

# Exact text values read as missing (the pandas CSV reader's default NA tokens).
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Text columns that are title-cased and that identify an employee.
TEXT_KEYS = ("name", "department", "job_title")

# Landed columns that carry provenance, not published headers.
LANDED_META = ("row_seq", "source_file")

# Clean-table text columns that pass through when present in the sources.
UNKNOWN_TEXT_COLUMNS = ("sick_vacation_payouts", "bargaining_unit")

# Column order of the clean table.
CLEAN_COLUMNS = (
    ("row_seq", "fiscal_year") + TEXT_KEYS + MONEY_COLUMNS + UNKNOWN_TEXT_COLUMNS
)

# Analytic view columns, in order.
VIEW_COLUMNS = (
    "name", "department", "job_title", "fiscal_year", "base_pay", "overtime",
    "sick_vacation", "other_cash", "total_cash", "total_benefits", "total_comp",
)

# Warehouse facts as the loader defines them, in output order.
FACT_OUTPUT_COLUMNS = ("name", "department", "job_title", "fiscal_year") + FACT_MONEY_COLUMNS

WAREHOUSE_TABLES = ("departments", "job_titles", "fiscal_years", "employees", "compensation")
