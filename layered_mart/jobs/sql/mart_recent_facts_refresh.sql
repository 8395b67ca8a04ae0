SELECT * EXCLUDE (fact_id, insert_dt, source_system, source_entity, source_id),
       insert_dt, source_system, source_entity, source_id
FROM mart_fact
WHERE insert_dt >= (SELECT max(insert_dt) FROM mart_fact) - INTERVAL 24 HOUR
QUALIFY fact_id = max(fact_id) OVER (PARTITION BY order_id, order_dt)
