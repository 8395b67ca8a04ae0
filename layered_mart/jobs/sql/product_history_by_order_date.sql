WITH states AS (
    SELECT product_src_id, order_dt AS start_dt, [dim_category, dim_supplier_name, dim_supplier_country] AS tracked
    FROM feed_lines WHERE product_src_id IS NOT NULL AND order_dt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_src_id, order_dt
                               ORDER BY line_id DESC, source_entity = 'LOCAL' DESC) = 1
), changes AS (
    SELECT * FROM states QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY product_src_id ORDER BY start_dt)
)
SELECT product_src_id, (row_number() OVER timeline)::INT AS version_no,
       tracked[1] AS product_category, tracked[2] AS supplier_name, tracked[3] AS supplier_country, start_dt,
       coalesce(lead(start_dt) OVER timeline - 1, DATE '9999-12-31') AS end_dt,
       CASE WHEN lead(start_dt) OVER timeline IS NULL THEN 'Y' ELSE 'N' END AS is_active
FROM changes WINDOW timeline AS (PARTITION BY product_src_id ORDER BY start_dt)
