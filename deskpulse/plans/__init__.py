"""End-to-end batch jobs that compose models, checks and reports, and write the results."""
