SELECT order_src_id, order_dt, location, state AS city, product_src_id, product_category,
       supplier_name, supplier_country, supplier_rating, buyer_src_id, branch_src_id,
       sales_price, revenue, product_cost, profit,
       CASE WHEN source_entity = 'LOCAL' THEN 'N/A' END AS shipping_type,
       CASE WHEN source_entity = 'LOCAL' THEN 0 END::DECIMAL(10, 2) AS shipping_cost,
       'SRC' AS source_system, source_entity, coalesce(order_src_id::VARCHAR, 'UNKNOWN') AS source_id
FROM feed_lines
