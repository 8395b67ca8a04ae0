WITH RECURSIVE variants AS (
    SELECT DISTINCT * EXCLUDE (line_id) FROM feed_lines WHERE order_dt IS NOT NULL
), deliveries AS (
    SELECT source_entity, delivered_on, row_number() OVER (PARTITION BY source_entity ORDER BY delivered_on) AS run_no
    FROM feed_lines GROUP BY source_entity, delivered_on
), runs AS (
    SELECT DISTINCT source_entity, 0::BIGINT AS run_no, NULL::DATE AS delivered_on, true AS succeeded,
           []::BIGINT[] AS taken, []::BIGINT[] AS held, NULL::DATE AS watermark
    FROM deliveries
    UNION ALL
    SELECT source_entity, run_no, delivered_on, succeeded, taken,
           CASE WHEN succeeded THEN list_distinct(held || taken) ELSE held END,
           CASE WHEN succeeded THEN coalesce(newest, watermark) ELSE watermark END
    FROM (
        SELECT d.*, any_value(r.held) AS held, r.watermark, max(v.order_dt) AS newest,
               count(v.order_dt) = count(DISTINCT v.order_src_id) AS succeeded,
               list_distinct(list(v.order_src_id)) AS taken
        FROM runs r
        JOIN deliveries d ON d.source_entity = r.source_entity AND d.run_no = r.run_no + 1
        LEFT JOIN variants v ON v.source_entity = d.source_entity AND v.delivered_on = d.delivered_on
                            AND v.order_dt >= coalesce(r.watermark, DATE '0001-01-01')
        GROUP BY ALL
    )
)
SELECT source_entity, delivered_on, CASE WHEN succeeded THEN 'SUCCESS' ELSE 'FAILED' END AS status,
       CASE WHEN succeeded THEN len(taken) ELSE 0 END AS loaded_rows,
       coalesce(watermark, DATE '1900-01-01') AS last_order_date, len(held) AS table_rows
FROM runs WHERE run_no > 0
