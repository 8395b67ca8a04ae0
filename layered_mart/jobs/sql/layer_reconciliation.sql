SELECT source_entity, date_trunc('quarter', order_dt)::DATE AS order_quarter,
       count(*) FILTER (layer = 'feed') AS feed_orders,
       count(*) FILTER (layer = 'core') AS core_rows,
       count(*) FILTER (layer = 'mart') AS mart_rows,
       coalesce(sum(revenue) FILTER (layer = 'feed'), 0)::DECIMAL(20, 2) AS feed_revenue,
       coalesce(sum(revenue) FILTER (layer = 'core'), 0)::DECIMAL(20, 2) AS core_revenue,
       coalesce(sum(revenue) FILTER (layer = 'mart'), 0)::DECIMAL(20, 2) AS mart_revenue
FROM (SELECT 'feed' AS layer, source_entity, order_dt, revenue FROM feed_orders
      UNION ALL SELECT 'core', source_entity, order_dt, revenue FROM core_fact
      UNION ALL SELECT 'mart', source_entity, order_dt, revenue FROM mart_fact)
GROUP BY ALL
