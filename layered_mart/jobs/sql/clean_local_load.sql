SELECT order_src_id, order_dt, location, state, product_src_id, product_category,
       supplier_name, supplier_country, supplier_rating, buyer_src_id, branch_src_id,
       sales_price, revenue, product_cost, profit,
       'SRC' AS source_system, source_entity, run_day::TIMESTAMP AS insert_dt
FROM clean_orders WHERE source_entity = 'LOCAL'
