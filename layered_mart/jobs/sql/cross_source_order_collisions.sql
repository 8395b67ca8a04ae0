SELECT order_src_id, l.order_dt AS local_order_dt, g.order_dt AS global_order_dt,
       l.revenue AS local_revenue, g.revenue AS global_revenue, l.order_dt = g.order_dt AS same_fact_key
FROM feed_orders l JOIN feed_orders g USING (order_src_id)
WHERE l.source_entity = 'LOCAL' AND g.source_entity = 'GLOBAL'
