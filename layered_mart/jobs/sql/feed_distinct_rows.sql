SELECT min(line_id) AS first_line_id, * EXCLUDE (line_id, delivered_on), count(*) AS copies
FROM global_feed GROUP BY ALL
