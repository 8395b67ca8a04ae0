SELECT order_src_id, order_dt, location AS country, state AS city, product_src_id, product_category,
       supplier_name, supplier_country, supplier_rating, buyer_src_id, branch_src_id,
       sales_price, revenue, product_cost, profit,
       NULL::VARCHAR AS shipping_type, NULL::DECIMAL(10, 2) AS shipping_cost, delivered_on::TIMESTAMP AS insert_dt
FROM source_states
WHERE source_entity = 'GLOBAL' AND run_day = (SELECT max(delivered_on) FROM global_feed)
