"""End-to-end jobs and reports.

Every public job here takes ``(spark, tables)`` -- ``tables`` being the
folder holding the raw Parquet tables -- plus optional parameters, and
returns a DataFrame with the report's columns.
"""
