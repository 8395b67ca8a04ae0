-- Of an order's last lines in the two runs, the later complete one gives date and amounts, and the earlier the members.
WITH offered AS (
    SELECT *, CASE WHEN delivered_on < DATE '2024-07-01' THEN 1 ELSE 2 END AS run
    FROM feed_lines WHERE order_src_id IS NOT NULL AND order_dt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_entity, run, order_src_id ORDER BY line_id DESC) = 1
)
SELECT order_src_id AS order_id, order_dt,
       min(run) OVER (PARTITION BY source_entity, order_src_id, order_dt, sales_price, revenue, product_cost, profit)
           AS run_no,
       source_entity, sales_price, revenue, product_cost, profit,
       arg_min(product_src_id, run) OVER per_order AS product_src_id,
       arg_min(buyer_src_id, run) OVER per_order AS buyer_src_id
FROM offered
WHERE has_ids AND has_amounts AND order_dt > DATE '1900-01-01'
WINDOW per_order AS (PARTITION BY source_entity, order_src_id)
QUALIFY run = max(run) OVER per_order
