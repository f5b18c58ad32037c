"""Pharmacy chain pipelines: star and snowflake sales schemas, product catalogue history and period totals."""
