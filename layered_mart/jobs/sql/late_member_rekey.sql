WITH missing AS (
    SELECT source_entity, order_src_id AS order_id,
           CASE WHEN product_src_id NOT IN (SELECT product_src_id FROM core_product WHERE end_dt = DATE '9999-12-31')
                THEN product_src_id::VARCHAR END AS product_id,
           CASE WHEN NOT EXISTS (SELECT 1 FROM core_supplier d
                                 WHERE d.supplier_name = dim_supplier_name AND d.supplier_country = dim_supplier_country)
                THEN dim_supplier_name || '|' || dim_supplier_country END AS supplier_id,
           CASE WHEN buyer_src_id NOT IN (SELECT buyer_src_id FROM core_buyer) THEN buyer_src_id::VARCHAR END AS buyer_id,
           CASE WHEN branch_src_id NOT IN (SELECT branch_src_id FROM core_branch)
                THEN branch_src_id::VARCHAR END AS branch_id,
           CASE WHEN NOT EXISTS (SELECT 1 FROM core_geo WHERE country = dim_country AND city = dim_city)
                THEN dim_country || '|' || dim_city END AS geo_id,
           CASE WHEN order_dt NOT IN (SELECT order_date FROM core_time) THEN order_dt::VARCHAR END AS time_id
    FROM feed_orders o
    WHERE NOT EXISTS (SELECT 1 FROM core_fact f
                      WHERE f.source_entity = o.source_entity AND f.order_id = o.order_src_id AND f.order_dt = o.order_dt)
)
FROM missing UNPIVOT (member FOR column_name IN (product_id, supplier_id, buyer_id, branch_id, geo_id, time_id))
