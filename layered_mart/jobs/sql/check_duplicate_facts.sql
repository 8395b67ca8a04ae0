SELECT order_id, order_dt, count(*) AS copies FROM mart_fact GROUP BY ALL HAVING copies > 1
