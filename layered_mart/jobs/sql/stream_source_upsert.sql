WITH lines AS (
    SELECT DISTINCT * FROM global_feed WHERE order_src_id IS NOT NULL AND order_dt IS NOT NULL
)
SELECT f.* EXCLUDE (line_id, delivered_on)
           REPLACE (l.order_dt AS order_dt, l.revenue AS revenue, l.product_cost AS product_cost, l.profit AS profit)
           RENAME (region AS city)
FROM (SELECT min(line_id) AS first_id, max(line_id) AS last_id FROM lines GROUP BY order_src_id)
JOIN lines f ON f.line_id = first_id
JOIN lines l ON l.line_id = last_id
