"""strata: bronze/silver/gold data jobs, data-quality reports, data protection and
access audits, written as Spark DataFrame, SQL and Structured Streaming jobs."""

__version__ = "0.1.0"
