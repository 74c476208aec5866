"""Paged OData API responses: parsing, scan selection and record landing.

An API scan requests ``$top=page_size`` records at ``$skip`` 0, page_size,
2*page_size, ... and stops after the first short page. Stored responses may
repeat a skip (a scan re-run after a failure, or a page fetched again with a
corrected value), so for each (resource, skip) the latest response wins.

Everything here is set-based: every body is parsed once into a stored table;
the latest response per skip is a partially aggregated ``max_by`` over narrow
columns; the end of each scan is the smallest skip whose page fails, is short
or has no successor (a self-join on ``skip + page_size``); records are
exploded from the used pages only. Nothing walks pages in a loop.

Page bodies are parsed by a small Arrow-batched Python helper because record
values must keep the exact text of JSON numbers (``1000.50`` stays
``1000.50``), which the JVM JSON reader re-renders.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, MapType, StringType

from wageline.session import run_dir

RECORDS_TYPE = ArrayType(MapType(StringType(), StringType()))

# Ship this module's helpers to Python workers by value, so executors need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _NumberText(str):
    """A JSON number kept as the text it was written with."""


def _value_text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return str(value)
    if isinstance(value, bool):
        return "true" if value else "false"
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def parse_body(body):
    """Records of one response body as a list of {key: text}; None if the body is not a JSON object.

    A body without a ``value`` array has no records.
    """
    if body is None:
        return None
    try:
        doc = json.loads(body, parse_float=_NumberText, parse_int=_NumberText)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    records = doc.get("value")
    if not isinstance(records, list):
        return []
    return [{str(k): _value_text(v) for k, v in rec.items()} if isinstance(rec, dict) else {}
            for rec in records]


@arrow_udf(RECORDS_TYPE)
def body_records(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The records of each body (see ``parse_body``).

    Records take far more room than their text, so those of one body are handed on before the next is parsed.
    """
    kind = pa.list_(pa.map_(pa.string(), pa.string()))
    for bodies in batches:
        for body in bodies:
            records = parse_body(body.as_py())
            yield pa.array([None if records is None else [list(record.items()) for record in records]], kind)


def with_page_size(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Responses of catalogued resources, with the catalog's page size and fiscal year."""
    return pages.join(catalog.select("resource_id", "page_size", "fiscal_year"), "resource_id")


def parsed_responses(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Responses at the skips a scan steps through, each with its records and their number.

    Works row by row, so it serves tables and streams alike. Only status-200
    bodies have records. Responses to skips between the steps are no part of a scan.
    """
    records = F.when(F.col("http_status") == 200, body_records(F.col("body")))
    return (with_page_size(pages, catalog).where("page_skip % page_size = 0")
            .select("response_id", "resource_id", "page_skip", "page_size", "http_status", "fetched_at",
                    records.alias("records"), F.col("fiscal_year").cast("int").alias("fiscal_year"))
            .select("*", F.greatest(F.size("records"), F.lit(0)).alias("record_count")))


def stored_responses(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """``parsed_responses`` written once under the shared folder, by fiscal year, and read back.

    Choosing pages then reads a few narrow columns, and no body is parsed twice.
    """
    spark = pages.sparkSession
    parsed = parsed_responses(pages, catalog)
    out = f"{run_dir(spark, 'responses')}/parsed"
    parsed.write.partitionBy("fiscal_year").parquet(out)
    return spark.read.schema(parsed.schema).parquet(out)


def latest_responses(parsed: DataFrame) -> DataFrame:
    """One row per (resource, skip): its latest response (by fetched_at, then response_id), without records.

    ``responses`` says how many responses the skip had.
    """
    kept = ("response_id", "page_size", "fiscal_year", "http_status", "record_count")
    return (parsed.groupBy("resource_id", "page_skip")
            .agg(F.max_by(F.struct(*kept), F.struct("fetched_at", "response_id")).alias("_r"),
                 F.count(F.lit(1)).alias("responses"))
            .select("resource_id", "page_skip", "_r.*", "responses"))


def scan_ends(latest: DataFrame) -> DataFrame:
    """Per resource whose skip 0 has a response: the skip of the page that ends its scan.

    A page ends the scan when it is not status 200, holds fewer than
    page_size records, or the next skip has no response.
    """
    meta = latest.select("resource_id", "page_skip", "page_size", "http_status", "record_count")
    nxt = meta.select("resource_id", (F.col("page_skip") - F.col("page_size")).alias("page_skip"),
                      F.lit(True).alias("_has_next"))
    ends_here = ((F.col("http_status") != 200) | (F.col("record_count") < F.col("page_size"))
                 | F.col("_has_next").isNull())
    flagged = meta.join(nxt, ["resource_id", "page_skip"], "left")
    return (flagged.groupBy("resource_id")
            .agg(F.min(F.when(ends_here, F.col("page_skip"))).alias("end_skip"),
                 F.min("page_skip").alias("_first"))
            .where(F.col("_first") == 0)
            .select("resource_id", "end_skip"))


def used_pages(latest: DataFrame) -> DataFrame:
    """Pages a sequential scan uses: skips up to its end, with ``last`` marking the end."""
    return (latest.join(scan_ends(latest), "resource_id")
            .where(F.col("page_skip") <= F.col("end_skip"))
            .withColumn("last", F.col("page_skip") == F.col("end_skip")))


def paged_scan_pages(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    return used_pages(latest_responses(stored_responses(pages, catalog))).select(
        "resource_id", "page_skip", "response_id", "http_status", "record_count", "last")


def scanned_records(parsed: DataFrame) -> DataFrame:
    """Records of every complete scan: resource_id, fiscal_year, record_index, record (as published).

    A scan is complete when it ends on a status-200 page with fewer than
    page_size records; other resources give no records.
    """
    used = used_pages(latest_responses(parsed))
    complete = used.where("last and http_status = 200 and record_count < page_size").select("resource_id")
    chosen = used.join(complete, "resource_id", "left_semi").select("response_id")
    return (parsed.join(chosen, "response_id", "left_semi")
            .select("resource_id", "fiscal_year", "page_skip", F.posexplode("records").alias("pos", "record"))
            .select("resource_id", "fiscal_year",
                    (F.col("page_skip") + F.col("pos")).cast("long").alias("record_index"), "record"))


def checked_responses(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """``stored_responses``, once the scan of every catalogued resource is known to be complete.

    A missing or failed page raises an error before anything is landed.
    """
    parsed = stored_responses(pages, catalog)
    ends = used_pages(latest_responses(parsed)).where("last")
    broken = (catalog.select("resource_id").join(ends, "resource_id", "left")
              .where("http_status is null or http_status <> 200 or record_count >= page_size").first())
    if broken and broken["http_status"] is None:
        raise ValueError(f"no response at skip 0 for resource {broken['resource_id']}")
    if broken:
        what = "failed" if broken["http_status"] != 200 else "missing next"
        raise ValueError(f"{what} page at skip {broken['page_skip']} of resource {broken['resource_id']}")
    return parsed


def landed_fields(parsed: DataFrame) -> DataFrame:
    """Landed records: resource_id, fiscal_year (from the catalog), record_index, fields.

    ``fields`` holds every key of the record except its own fiscal_year.
    """
    return scanned_records(parsed).select(
        "resource_id", "fiscal_year", "record_index",
        F.map_filter("record", lambda key, _: key != "fiscal_year").alias("fields"))


def extract_landing(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Landed records of every catalogued resource; fails on an incomplete scan."""
    return landed_fields(checked_responses(pages, catalog))


def page_records(pages: DataFrame) -> DataFrame:
    """Every record of every status-200 response (repeats included): response_id, position, fields."""
    ok = pages.where(F.col("http_status") == 200).select("response_id", body_records(F.col("body")).alias("records"))
    return ok.select("response_id", F.posexplode("records").alias("position", "fields")).select(
        "response_id", F.col("position").cast("int").alias("position"), "fields")


def record_key_profile(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per (fiscal_year, key): scanned records having the key, and datasets publishing it."""
    keys = scanned_records(checked_responses(pages, catalog)).select(
        "fiscal_year", "resource_id", F.explode(F.map_keys("record")).alias("key"))
    per_resource = keys.groupBy("fiscal_year", "key", "resource_id").agg(F.count(F.lit(1)).alias("n"))
    return per_resource.groupBy("fiscal_year", "key").agg(
        F.sum("n").cast("long").alias("records"), F.count(F.lit(1)).alias("datasets"))


def page_fetch_audit(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalogued resource: pages used, records, error, repeated and ignored responses, completeness."""
    scoped = with_page_size(pages, catalog)
    raw = scoped.groupBy("resource_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(F.col("http_status") != 200, 1)).alias("error_responses"),
        F.count_distinct("page_skip").alias("_skips"))
    used = used_pages(latest_responses(stored_responses(pages, catalog)))
    used_n = used.groupBy("resource_id").agg(
        F.count(F.lit(1)).alias("pages_used"),
        F.sum("record_count").cast("long").alias("records"),
        F.max(F.when(F.col("last"), F.col("http_status") == 200)).alias("complete"))
    return (catalog.select("resource_id", "fiscal_year")
            .join(raw, "resource_id", "left").join(used_n, "resource_id", "left")
            .select("resource_id", "fiscal_year",
                    F.coalesce("pages_used", F.lit(0)).cast("long").alias("pages_used"),
                    F.coalesce("records", F.lit(0)).cast("long").alias("records"),
                    F.coalesce("error_responses", F.lit(0)).cast("long").alias("error_responses"),
                    (F.coalesce("_rows", F.lit(0)) - F.coalesce("_skips", F.lit(0))).cast("long")
                    .alias("repeated_responses"),
                    (F.coalesce("_skips", F.lit(0)) - F.coalesce("pages_used", F.lit(0))).cast("long")
                    .alias("ignored_pages"),
                    F.coalesce("complete", F.lit(False)).alias("complete")))


def refetch_plan(pages: DataFrame, catalog: DataFrame, counts: DataFrame) -> DataFrame:
    """Pages whose records are not as many as the dataset's published count leaves for them.

    One row per (resource_id, page_skip): http_status of the latest response
    (null without one), expected_records and found_records. The published
    count is the latest that a count request returned; a resource without one
    gives a single row of nulls.
    """
    published = counts.where("record_count is not null").groupBy("resource_id").agg(
        F.max_by("record_count", F.struct("counted_at", "count_id")).alias("published"))
    known = catalog.select("resource_id", "page_size").join(published, "resource_id", "left")
    skips = F.sequence(F.lit(0).cast("long"), F.greatest("published", F.lit(1)) - 1, F.col("page_size").cast("long"))
    due = known.where("published is not null").select("resource_id", F.explode(skips).alias("page_skip"))
    found = latest_responses(stored_responses(pages, catalog)).select("resource_id", "page_skip", "http_status", "record_count")
    expected = F.greatest(F.least(F.col("published") - F.col("page_skip"), F.col("page_size")), F.lit(0)).cast("long")
    compared = (due.join(found, ["resource_id", "page_skip"], "full").join(known.where("published is not null"), "resource_id")
                .select("resource_id", "page_skip", "http_status", expected.alias("expected_records"),
                        F.coalesce("record_count", F.lit(0)).cast("long").alias("found_records"))
                .where("expected_records <> found_records"))
    return compared.unionByName(known.where("published is null").select("resource_id"), allowMissingColumns=True)
