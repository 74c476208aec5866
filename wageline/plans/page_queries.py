"""API page jobs over a folder holding ``dataset_catalog`` and ``odata_pages``."""

from __future__ import annotations

from wageline.sources import odata as O
from wageline.sources.tables import dataset_catalog, odata_pages, read_table


def page_records_query(spark, folder):
    return O.page_records(odata_pages(spark, folder))


def paged_scan_pages_query(spark, folder):
    return O.paged_scan_pages(odata_pages(spark, folder), dataset_catalog(spark, folder))


def record_key_profile_query(spark, folder):
    return O.record_key_profile(odata_pages(spark, folder), dataset_catalog(spark, folder))


def page_fetch_audit_query(spark, folder):
    return O.page_fetch_audit(odata_pages(spark, folder), dataset_catalog(spark, folder))


def extract_landing_query(spark, folder):
    """Landed records of every catalogued resource, which are written as one folder per year too."""
    from wageline.plans.pipeline import land_records
    from wageline.session import run_dir
    records = O.extract_landing(odata_pages(spark, folder), dataset_catalog(spark, folder))
    out = f"{run_dir(spark, 'extract')}/landed"
    land_records(spark, records, out)
    return records


def refetch_plan_query(spark, folder):
    """Pages to fetch again before landing."""
    return O.refetch_plan(odata_pages(spark, folder), dataset_catalog(spark, folder), read_table(spark, folder, "dataset_counts"))
