SELECT source_entity, order_src_id AS order_id, order_dt,
       coalesce((SELECT max(product_id) FROM core_product d
                 WHERE d.product_src_id = o.product_src_id AND end_dt = DATE '9999-12-31'), -1) AS product_id,
       coalesce((SELECT max(supplier_id) FROM core_supplier d
                 WHERE d.supplier_name = dim_supplier_name AND d.supplier_country = dim_supplier_country), -1) AS supplier_id,
       coalesce((SELECT max(buyer_id) FROM core_buyer d WHERE d.buyer_src_id = o.buyer_src_id), -1) AS buyer_id,
       coalesce((SELECT max(branch_id) FROM core_branch d WHERE d.branch_src_id = o.branch_src_id), -1) AS branch_id,
       coalesce((SELECT max(geo_id) FROM core_geo WHERE country = dim_country AND city = dim_city), -1) AS geo_id,
       coalesce((SELECT max(time_id) FROM core_time WHERE order_date = o.order_dt), -1) AS time_id,
       coalesce(COLUMNS('^(sales_price|revenue|product_cost|profit)$'), 0)::DECIMAL(10, 2)
FROM feed_orders o
WHERE NOT EXISTS (SELECT 1 FROM core_fact f
                  WHERE f.source_entity = o.source_entity AND f.order_id = o.order_src_id AND f.order_dt = o.order_dt)
