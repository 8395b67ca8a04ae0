WITH keyed AS (
    SELECT order_src_id AS order_id, order_dt,
           (SELECT max(product_id) FROM core_product d WHERE d.product_src_id = o.product_src_id) AS product_id,
           (SELECT max(supplier_id) FROM core_supplier d
            WHERE d.supplier_name = o.supplier_name AND d.supplier_country = o.supplier_country) AS supplier_id,
           (SELECT max(buyer_id) FROM core_buyer d WHERE d.buyer_src_id = o.buyer_src_id) AS buyer_id,
           (SELECT max(branch_id) FROM core_branch d WHERE d.branch_src_id = o.branch_src_id) AS branch_id,
           coalesce((SELECT max(geo_id) FROM core_geo WHERE country = o.location AND city = o.state), 1) AS geo_id,
           coalesce((SELECT max(time_id) FROM core_time WHERE order_date = o.order_dt), 1) AS time_id,
           sales_price, revenue, product_cost, profit, TIMESTAMP '2025-01-01' AS insert_dt,
           'SRC' AS source_system, source_entity, order_src_id::VARCHAR AS source_id,
           CASE WHEN source_entity = 'LOCAL' THEN 'N/A' END AS shipping_type,
           CASE WHEN source_entity = 'LOCAL' THEN 0 END::DECIMAL(10, 2) AS shipping_cost
    FROM feed_orders o WHERE has_amounts
)
SELECT * FROM keyed ANTI JOIN core_fact USING (order_id, order_dt)
WHERE product_id IS NOT NULL AND supplier_id IS NOT NULL AND buyer_id IS NOT NULL AND branch_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id, order_dt ORDER BY source_entity = 'LOCAL' DESC) = 1
