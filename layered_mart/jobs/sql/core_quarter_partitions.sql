WITH quarters AS (
    SELECT unnest(generate_series(date_trunc('quarter', min(order_dt)), max(order_dt), INTERVAL 3 MONTH))::DATE AS from_dt
    FROM feed_lines
)
SELECT strftime(from_dt, '%Y%m') AS partition_label, from_dt, (from_dt + INTERVAL 3 MONTH)::DATE AS to_dt,
       (SELECT count(*) FROM local_feed WHERE date_trunc('quarter', order_dt) = from_dt) AS local_rows,
       (SELECT count(*) FROM global_feed WHERE date_trunc('quarter', order_dt) = from_dt) AS global_rows
FROM quarters
