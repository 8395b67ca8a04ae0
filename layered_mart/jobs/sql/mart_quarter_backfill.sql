SELECT order_id, order_dt, date_trunc('quarter', order_dt)::DATE AS order_quarter,
       product_id, supplier_id, buyer_id, branch_id, geo_id, time_id,
       sales_price, revenue, product_cost, profit, shipping_type, shipping_cost, source_entity,
       CASE WHEN rebuilt THEN TIMESTAMP '2025-01-01' ELSE insert_dt END AS insert_dt, rebuilt
FROM (SELECT *, false AS rebuilt FROM mart_fact UNION ALL SELECT *, true FROM core_fact)
WHERE rebuilt = (order_dt BETWEEN DATE '2023-04-01' AND DATE '2023-12-31')
