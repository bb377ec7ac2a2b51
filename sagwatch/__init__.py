"""Ground-settlement monitoring on Spark: ingestion, data quality checks, analysis and export."""

__version__ = "0.1.0"
