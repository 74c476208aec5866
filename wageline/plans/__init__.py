"""The analytic view, the dashboard filters, the reports and the ETL chain."""
