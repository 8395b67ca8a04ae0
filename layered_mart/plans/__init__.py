"""Load steps for each warehouse layer. Each step reads stored tables, commits one change and logs it."""
