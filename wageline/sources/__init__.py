"""Readers and writers: warehouse tables, API page responses, CSV files and JDBC."""
