WITH candidates AS (
    SELECT *, struct_pack(sales_price, revenue, product_cost, profit, shipping_type, shipping_cost) AS measures
    FROM core_fact WHERE insert_dt >= (SELECT coalesce(max(insert_dt), TIMESTAMP '1900-01-01') FROM mart_fact)
), updates AS (
    SELECT fact_id, unnest(measures)
    FROM mart_fact
    JOIN (SELECT order_id, order_dt, arg_max(measures, transaction_id) AS measures FROM candidates GROUP BY ALL)
    USING (order_id, order_dt)
    WHERE measures IS DISTINCT FROM struct_pack(sales_price, revenue, product_cost, profit, shipping_type, shipping_cost)
)
SELECT * EXCLUDE (fact_id), 'kept' AS action FROM mart_fact ANTI JOIN updates USING (fact_id)
UNION ALL BY NAME
SELECT m.* EXCLUDE (fact_id, insert_dt, sales_price, revenue, product_cost, profit, shipping_type, shipping_cost),
       u.* EXCLUDE (fact_id), TIMESTAMP '2025-01-01' AS insert_dt, 'updated' AS action
FROM mart_fact m JOIN updates u ON u.fact_id = m.fact_id
UNION ALL BY NAME
SELECT * EXCLUDE (transaction_id, measures, day_id)
         REPLACE (day_id AS time_id, TIMESTAMP '2025-01-01' AS insert_dt, order_id::VARCHAR AS source_id),
       'inserted' AS action
FROM candidates
JOIN (SELECT order_date AS order_dt, max(time_id) AS day_id FROM core_time GROUP BY ALL) USING (order_dt)
SEMI JOIN core_product USING (product_id)
ANTI JOIN mart_fact USING (order_id, order_dt)
