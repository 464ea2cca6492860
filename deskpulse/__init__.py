"""Customer-support analytics on Spark: builds fact tables, quality checks and reports from raw helpdesk exports."""

__version__ = "0.1.0"
