"""End-to-end jobs and reports. Each ``run_*`` function takes (spark, root) and returns a DataFrame."""
