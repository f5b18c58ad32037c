"""PySpark pipelines that build star schemas and KPIs from raw CSV files."""

__version__ = "0.2.0"
