-- Each delivery's orders, with the latest order date of the feed's earlier deliveries as watermark.
WITH counted AS (
    SELECT * FROM feed_lines
    WHERE order_src_id IS NOT NULL AND order_dt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_entity, delivered_on, order_src_id ORDER BY line_id DESC) = 1
), newest AS (
    SELECT source_entity, delivered_on, max(order_dt) AS order_dt FROM counted GROUP BY ALL
)
SELECT *,
       (SELECT max(n.order_dt) FROM newest n
        WHERE n.source_entity = c.source_entity AND n.delivered_on < c.delivered_on) AS watermark
FROM counted c
