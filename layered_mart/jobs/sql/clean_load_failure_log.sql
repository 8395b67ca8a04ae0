WITH RECURSIVE deliveries AS (
    SELECT source_entity, delivered_on, row_number() OVER (PARTITION BY source_entity ORDER BY delivered_on) AS run_no
    FROM feed_lines GROUP BY source_entity, delivered_on
), runs AS (
    SELECT DISTINCT source_entity, 0::BIGINT AS run_no, NULL::DATE AS delivered_on, 0::BIGINT AS bad_rows,
           []::BIGINT[] AS taken, []::BIGINT[] AS held, DATE '1900-01-01' AS watermark
    FROM deliveries
    UNION ALL
    SELECT source_entity, run_no, delivered_on, bad_rows, taken,
           CASE WHEN bad_rows = 0 THEN list_distinct(held || taken) ELSE held END,
           CASE WHEN bad_rows = 0 THEN coalesce(newest, watermark) ELSE watermark END
    FROM (
        SELECT d.*, any_value(r.held) AS held, r.watermark, max(s.order_dt) AS newest,
               count(*) FILTER (NOT s.has_ids) AS bad_rows, list_distinct(list(s.order_src_id)) AS taken
        FROM runs r
        JOIN deliveries d ON d.source_entity = r.source_entity AND d.run_no = r.run_no + 1
        LEFT JOIN source_states s
               ON s.source_entity = d.source_entity AND s.run_day = d.delivered_on AND s.order_dt > r.watermark
        GROUP BY ALL
    )
)
SELECT source_entity, delivered_on, CASE WHEN bad_rows = 0 THEN 'SUCCESS' ELSE 'FAILED' END AS status,
       CASE WHEN bad_rows = 0 THEN len(taken) ELSE 0 END AS loaded_rows,
       bad_rows, watermark AS last_order_date, len(held) AS table_rows
FROM runs WHERE run_no > 0
