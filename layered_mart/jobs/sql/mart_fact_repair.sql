WITH core AS (
    SELECT * REPLACE (order_id::VARCHAR AS source_id),
           (SELECT max(t.time_id) FROM core_time t WHERE t.order_date = order_dt) AS day_id,
           product_id IN (SELECT product_id FROM core_product) AS has_product
    FROM core_fact QUALIFY transaction_id = max(transaction_id) OVER (PARTITION BY order_id, order_dt)
), mart AS (
    SELECT * FROM mart_fact QUALIFY fact_id = max(fact_id) OVER (PARTITION BY order_id, order_dt)
), repaired AS (
    SELECT c.* EXCLUDE (transaction_id, insert_dt, day_id, has_product)
               REPLACE (coalesce(day_id, m.time_id) AS time_id, IF(has_product, c.product_id, m.product_id) AS product_id)
    FROM core c LEFT JOIN mart m ON m.order_id = c.order_id AND m.order_dt = c.order_dt
    WHERE fact_id IS NOT NULL OR (day_id IS NOT NULL AND has_product)
), sound AS (
    SELECT order_id, order_dt, 'kept' AS action
    FROM (FROM repaired INTERSECT SELECT * EXCLUDE (fact_id, insert_dt) FROM mart)
)
SELECT r.*, IF(s.action = 'kept', m.insert_dt, TIMESTAMP '2025-01-01') AS insert_dt,
       coalesce(s.action, IF(fact_id IS NULL, 'inserted', 'updated')) AS action
FROM repaired r LEFT JOIN mart m USING (order_id, order_dt) LEFT JOIN sound s USING (order_id, order_dt)
