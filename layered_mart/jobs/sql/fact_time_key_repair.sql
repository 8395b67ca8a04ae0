SELECT transaction_id, order_dt, time_id AS old_time_id FROM core_fact f
WHERE time_id IS DISTINCT FROM (SELECT max(t.time_id) FROM core_time t WHERE order_date = f.order_dt)
