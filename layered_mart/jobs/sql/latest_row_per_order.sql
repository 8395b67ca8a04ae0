SELECT DISTINCT g.*, line_count
FROM global_feed g
JOIN (SELECT max(line_id) AS line_id, count(DISTINCT line_id) AS line_count
      FROM global_feed WHERE order_src_id IS NOT NULL GROUP BY order_src_id) USING (line_id)
