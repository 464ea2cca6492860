"""Data quality checks that gate a build, and audits that monitor its source exports."""
