WITH quarters AS (
    SELECT unnest(generate_series(date_trunc('quarter', min(order_dt)), max(order_dt), INTERVAL 3 MONTH))::DATE AS from_dt
    FROM core_fact
)
SELECT strftime(from_dt, '%Y_%m') AS partition_label, from_dt, (from_dt + INTERVAL 3 MONTH)::DATE AS to_dt,
       (SELECT count(*) FROM core_fact WHERE date_trunc('quarter', order_dt) = from_dt) AS core_rows,
       (SELECT count(*) FROM mart_fact WHERE date_trunc('quarter', order_dt) = from_dt) AS mart_rows
FROM quarters
