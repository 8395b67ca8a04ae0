-- The content of each feed's source table after each of its deliveries (run_day).
WITH taken AS (
    SELECT d.delivered_on AS run_day, o.*,
           row_number() OVER (per_order ORDER BY o.delivered_on) AS from_first,
           row_number() OVER (per_order ORDER BY o.delivered_on DESC) AS from_last
    FROM delivered_orders o
    JOIN (SELECT DISTINCT source_entity, delivered_on FROM feed_lines) d
      ON d.source_entity = o.source_entity AND d.delivered_on >= o.delivered_on
    WHERE o.watermark IS NULL OR o.order_dt >= o.watermark
    WINDOW per_order AS (PARTITION BY o.source_entity, d.delivered_on, o.order_src_id)
)
SELECT f.* REPLACE (l.order_dt AS order_dt, l.revenue AS revenue, l.product_cost AS product_cost, l.profit AS profit)
FROM taken f
JOIN taken l ON (l.source_entity, l.run_day, l.order_src_id) = (f.source_entity, f.run_day, f.order_src_id)
WHERE f.from_first = 1 AND l.from_last = 1
