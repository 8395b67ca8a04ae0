SELECT transaction_id, f.source_entity, order_id, coalesce(c.order_dt, f.order_dt) AS order_dt,
       date_trunc('quarter', coalesce(c.order_dt, f.order_dt))::DATE AS order_quarter,
       CASE WHEN c.order_dt <> f.order_dt
            THEN coalesce((SELECT max(t.time_id) FROM core_time t WHERE order_date = c.order_dt), 1)
            ELSE f.time_id END AS time_id,
       coalesce(c.sales_price, f.sales_price) AS sales_price, coalesce(c.revenue, f.revenue) AS revenue,
       coalesce(c.product_cost, f.product_cost) AS product_cost, coalesce(c.profit, f.profit) AS profit,
       CASE WHEN c.order_dt <> f.order_dt THEN 'moved'
            WHEN c.sales_price <> f.sales_price OR c.revenue <> f.revenue
                 OR c.product_cost <> f.product_cost OR c.profit <> f.profit THEN 'updated'
            ELSE 'kept' END AS action
FROM core_fact f
LEFT JOIN feed_orders c ON c.has_amounts AND c.source_entity = f.source_entity AND c.order_src_id = f.order_id
QUALIFY c.order_src_id IS NULL OR transaction_id = max(transaction_id) OVER (PARTITION BY f.source_entity, order_id)
