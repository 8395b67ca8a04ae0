WITH clean AS (
    SELECT * FROM feed_orders WHERE has_ids AND order_dt > DATE '1900-01-01'
), judged AS (
    SELECT 'source_' || lower(source_entity) AS table_name,
           CASE WHEN order_src_id IS NULL THEN 'missing order_src_id'
                WHEN order_dt IS NULL THEN 'missing order_dt' END AS reason
    FROM feed_lines
    UNION ALL
    SELECT 'clean_' || lower(source_entity),
           CASE WHEN order_dt <= DATE '1900-01-01' THEN 'dated 1900-01-01 or before'
                WHEN product_src_id IS NULL THEN 'missing product_src_id'
                WHEN buyer_src_id IS NULL THEN 'missing buyer_src_id'
                WHEN branch_src_id IS NULL THEN 'missing branch_src_id' END
    FROM feed_orders
    UNION ALL
    SELECT 'core_fact',
           CASE WHEN sales_price IS NULL THEN 'missing sales_price' WHEN revenue IS NULL THEN 'missing revenue'
                WHEN product_cost IS NULL THEN 'missing product_cost' WHEN profit IS NULL THEN 'missing profit' END
    FROM clean
    UNION ALL
    SELECT 'core_fact', 'order id and date taken by another feed'
    FROM clean WHERE has_amounts GROUP BY order_src_id, order_dt HAVING count(*) > 1
)
SELECT table_name, reason, count(*) AS rejected_rows, TIMESTAMP '2025-01-01' AS last_run_time
FROM judged WHERE reason IS NOT NULL GROUP BY table_name, reason
