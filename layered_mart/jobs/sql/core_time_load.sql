SELECT * EXCLUDE (time_id), false AS is_new FROM core_time
UNION ALL
SELECT DISTINCT order_dt, year(order_dt)::INT, quarter(order_dt)::INT, month(order_dt)::INT, week(order_dt)::INT,
       day(order_dt)::INT, TIMESTAMP '2025-01-01', true
FROM feed_lines ANTI JOIN core_time ON order_date = order_dt WHERE order_dt IS NOT NULL
