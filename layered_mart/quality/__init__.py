"""Data quality checks for feeds, facts, history and logs. Each takes DataFrames and returns its findings."""
