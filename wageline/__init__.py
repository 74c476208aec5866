"""wageline: payroll and compensation analytics on Apache Spark.

The package ingests yearly compensation datasets (paged JSON API responses,
landed CSV files or JDBC tables), reconciles their drifting headers, cleans
text and currency, removes duplicates, builds a dimensional warehouse with
repeatable keys and integrity checks, and answers the dashboard's reports as
plain DataFrame functions.

Layout:
  functions/  column expressions (whitespace, title case, money parsing, formats)
  sources/    readers and writers (warehouse tables, API pages, CSV, JDBC)
  operators/  table-to-table jobs (cleaning, warehouse load, audits, quantiles)
  plans/      the analytic view, dashboard filters, reports and the ETL chain
  streaming/  Structured Streaming variants of ingest, cleaning and totals
"""

__version__ = "0.1.0"
