SELECT order_src_id, order_dt, location, state, product_src_id, product_category,
       supplier_name, supplier_country, supplier_rating, buyer_src_id, branch_src_id,
       sales_price, revenue, product_cost, profit, delivered_on::TIMESTAMP AS insert_dt
FROM source_states
WHERE source_entity = 'LOCAL' AND run_day = (SELECT max(delivered_on) FROM local_feed)
