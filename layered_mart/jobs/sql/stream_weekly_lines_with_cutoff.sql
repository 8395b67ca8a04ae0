WITH lines AS (
    SELECT DISTINCT line_id, order_dt, revenue,
           coalesce(order_dt < (SELECT max(order_dt) - 30 FROM global_feed e WHERE e.delivered_on < g.delivered_on), false)
               AS late
    FROM global_feed g WHERE order_dt IS NOT NULL
)
SELECT date_trunc('week', order_dt)::DATE AS week_start,
       count(*) FILTER (NOT late) AS accepted_lines, count(*) FILTER (late) AS late_lines,
       coalesce(sum(revenue) FILTER (NOT late), 0)::DECIMAL(20, 2) AS revenue
FROM lines GROUP BY ALL
