-- A strict source load takes a delivery whole or not at all. The clean load sees each order with its first ids.
WITH RECURSIVE variants AS (
    SELECT DISTINCT * EXCLUDE (line_id), dense_rank() OVER (PARTITION BY source_entity ORDER BY delivered_on) AS run_no
    FROM feed_lines
), source_runs AS (
    SELECT unnest(['LOCAL', 'GLOBAL']) AS source_entity, 0::BIGINT AS run_no, 'PENDING' AS status, 0::BIGINT AS taken,
           NULL::DATE AS first_day, NULL::DATE AS watermark
    UNION ALL
    SELECT source_entity, run_no, IF(due = orders, 'SUCCESS', 'FAILED'), IF(due = orders, due, taken), watermark,
           IF(due = orders, coalesce(newest, watermark), watermark)
    FROM (
        SELECT source_entity, run_no, taken, watermark, count(*) FILTER (is_due) AS due,
               count(DISTINCT order_src_id) FILTER (is_due) AS orders, max(order_dt) FILTER (is_due) AS newest
        FROM (
            SELECT v.*, r.taken, r.watermark, v.order_dt >= coalesce(r.watermark, v.order_dt) AS is_due
            FROM source_runs r JOIN variants v ON v.source_entity = r.source_entity AND v.run_no = r.run_no + 1
        )
        GROUP BY ALL
    )
), loaded AS (
    SELECT v.* FROM variants v JOIN source_runs r USING (source_entity, run_no)
    WHERE r.status = 'SUCCESS' AND v.order_dt >= coalesce(r.first_day, v.order_dt)
), held AS (
    SELECT r.source_entity, r.clean_no, max(l.order_dt) AS order_dt, arg_min(l.has_ids, l.run_no) AS has_ids
    FROM (
        SELECT *, row_number() OVER (PARTITION BY source_entity ORDER BY run_no) AS clean_no
        FROM source_runs WHERE status = 'SUCCESS'
    ) r
    LEFT JOIN loaded l ON l.source_entity = r.source_entity AND l.run_no <= r.run_no
    GROUP BY r.source_entity, r.clean_no, l.order_src_id
), clean_runs AS (
    SELECT source_entity, run_no, status, taken, DATE '1900-01-01' AS watermark FROM source_runs WHERE run_no = 0
    UNION ALL
    SELECT source_entity, clean_no, IF(bad = 0, 'SUCCESS', 'FAILED'), IF(bad = 0, due, taken),
           IF(bad = 0, greatest(newest, watermark), watermark)
    FROM (
        SELECT r.source_entity, h.clean_no, r.taken, r.watermark, count(*) FILTER (h.order_dt > r.watermark) AS due,
               count(*) FILTER (h.order_dt > r.watermark AND NOT h.has_ids) AS bad, max(h.order_dt) AS newest
        FROM clean_runs r JOIN held h ON h.source_entity = r.source_entity AND h.clean_no = r.run_no + 1
        GROUP BY ALL
    )
)
SELECT layer || '_' || lower(source_entity) AS table_name, coalesce(watermark, DATE '1900-01-01') AS last_order_date,
       taken AS inserted_rows, status
FROM (SELECT 'source' AS layer, * FROM source_runs UNION ALL BY NAME SELECT 'clean' AS layer, * FROM clean_runs)
QUALIFY run_no = max(run_no) OVER (PARTITION BY layer, source_entity)
