WITH compared AS (
    SELECT fact_id, order_id, order_dt, transaction_id, (c.revenue - m.revenue)::DECIMAL(11, 2) AS revenue_gap,
           concat_ws(',',
               CASE WHEN m.branch_id <> c.branch_id THEN 'branch_id' END,
               CASE WHEN m.buyer_id <> c.buyer_id THEN 'buyer_id' END,
               CASE WHEN m.geo_id <> c.geo_id THEN 'geo_id' END,
               CASE WHEN m.product_cost <> c.product_cost THEN 'product_cost' END,
               CASE WHEN m.product_id <> c.product_id THEN 'product_id' END,
               CASE WHEN m.profit <> c.profit THEN 'profit' END,
               CASE WHEN m.revenue <> c.revenue THEN 'revenue' END,
               CASE WHEN m.sales_price <> c.sales_price THEN 'sales_price' END,
               CASE WHEN m.shipping_cost IS DISTINCT FROM c.shipping_cost THEN 'shipping_cost' END,
               CASE WHEN m.shipping_type IS DISTINCT FROM c.shipping_type THEN 'shipping_type' END,
               CASE WHEN m.supplier_id <> c.supplier_id THEN 'supplier_id' END,
               CASE WHEN m.time_id <> c.time_id THEN 'time_id' END) AS differing
    FROM mart_fact m LEFT JOIN core_fact c USING (order_id, order_dt)
    QUALIFY row_number() OVER (PARTITION BY fact_id ORDER BY transaction_id DESC) = 1
)
SELECT fact_id, order_id, order_dt, CASE WHEN transaction_id IS NULL THEN 'not_in_core' ELSE 'differs' END AS finding,
       CASE WHEN transaction_id IS NOT NULL THEN differing END AS differing_columns, revenue_gap
FROM compared WHERE transaction_id IS NULL OR differing <> ''
