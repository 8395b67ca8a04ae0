SELECT source_entity, order_id, count(*) AS fact_rows, min(order_dt) AS first_order_dt, max(order_dt) AS last_order_dt,
       sum(revenue) FILTER (NOT is_newest)::DECIMAL(20, 2) AS stale_revenue
FROM (SELECT *, transaction_id = max(transaction_id) OVER (PARTITION BY source_entity, order_id) AS is_newest
      FROM core_fact)
GROUP BY ALL HAVING count(DISTINCT order_dt) > 1
