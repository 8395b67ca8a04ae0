SELECT source_entity, order_dt, count(*) AS orders,
       coalesce(sum(revenue), 0)::DECIMAL(20, 2) AS revenue, coalesce(sum(profit), 0)::DECIMAL(20, 2) AS profit
FROM feed_orders GROUP BY ALL
