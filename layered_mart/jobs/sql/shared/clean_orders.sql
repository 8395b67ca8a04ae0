-- Both clean tables after source and clean were loaded for every delivery.
WITH complete AS (
    SELECT * FROM source_states WHERE has_ids AND order_dt > DATE '1900-01-01'
), newest AS (
    SELECT source_entity, run_day, max(order_dt) AS order_dt FROM complete GROUP BY ALL
), taken AS (
    SELECT * FROM complete c
    WHERE NOT EXISTS (SELECT 1 FROM newest n
                      WHERE n.source_entity = c.source_entity AND n.run_day < c.run_day AND n.order_dt >= c.order_dt)
)
SELECT * REPLACE (max(order_dt) OVER per_order AS order_dt)
FROM taken
WINDOW per_order AS (PARTITION BY source_entity, order_src_id)
QUALIFY run_day = min(run_day) OVER per_order
