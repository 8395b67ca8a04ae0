SELECT order_id, order_dt,
       coalesce(insert_dt >= (SELECT coalesce(max(insert_dt), TIMESTAMP '1900-01-01') FROM mart_fact), false) AS pending
FROM core_fact ANTI JOIN mart_fact USING (order_id, order_dt)
