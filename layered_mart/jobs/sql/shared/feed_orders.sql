-- Each feed's orders, by their last line that has an id and a date.
SELECT * FROM feed_lines
WHERE order_src_id IS NOT NULL AND order_dt IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_entity, order_src_id ORDER BY line_id DESC) = 1
