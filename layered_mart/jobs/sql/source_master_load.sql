WITH judged AS (
    SELECT *, watermark IS NULL OR order_dt >= watermark AS taken,
           min(CASE WHEN taken THEN delivered_on END) OVER (PARTITION BY source_entity, order_src_id) AS first_taken
    FROM delivered_orders
)
SELECT source_entity, delivered_on,
       count(*) FILTER (taken AND first_taken = delivered_on) AS inserted_rows,
       count(*) FILTER (taken AND first_taken < delivered_on) AS updated_rows,
       count(*) FILTER (NOT taken) AS skipped_rows,
       coalesce(max(max(order_dt)) OVER (PARTITION BY source_entity ORDER BY delivered_on), DATE '1900-01-01')
           AS last_order_date,
       'SUCCESS' AS status
FROM (SELECT DISTINCT source_entity, delivered_on FROM feed_lines) LEFT JOIN judged USING (source_entity, delivered_on)
GROUP BY source_entity, delivered_on
