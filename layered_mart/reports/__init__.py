"""Reports, approximate aggregates and lightweight models built on the star schema and the feeds."""
