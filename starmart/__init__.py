"""Layered warehouse jobs on Spark: landing, staging, star schemas and reports."""
