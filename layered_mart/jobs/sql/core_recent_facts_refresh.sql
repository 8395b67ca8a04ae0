SELECT * EXCLUDE (transaction_id) FROM core_fact
WHERE insert_dt >= (SELECT max(insert_dt) FROM core_fact) - INTERVAL 24 HOUR
QUALIFY transaction_id = max(transaction_id) OVER (PARTITION BY order_id, order_dt)
