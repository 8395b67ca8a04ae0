WITH judged AS (
    SELECT c.transaction_id, c.source_entity, c.order_dt, c.revenue, CASE
        WHEN count(m.fact_id) = 0 THEN 'insert'
        WHEN bool_or((m.sales_price, m.revenue, m.product_cost, m.profit, m.shipping_type, m.shipping_cost)
            IS DISTINCT FROM (c.sales_price, c.revenue, c.product_cost, c.profit, c.shipping_type, c.shipping_cost))
        THEN 'update' ELSE 'noop' END AS action
    FROM core_fact c LEFT JOIN mart_fact m USING (order_id, order_dt)
    WHERE c.insert_dt >= (SELECT coalesce(max(insert_dt), TIMESTAMP '1900-01-01') FROM mart_fact)
    GROUP BY ALL
)
SELECT source_entity, date_trunc('quarter', order_dt)::DATE AS order_quarter, action,
       count(*) AS fact_rows, sum(revenue)::DECIMAL(20, 2) AS revenue
FROM judged GROUP BY ALL
