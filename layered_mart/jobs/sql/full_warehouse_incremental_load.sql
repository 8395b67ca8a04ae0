WITH offered AS (
    SELECT *, CASE WHEN delivered_on < DATE '2024-07-01' THEN 1 ELSE 2 END AS run_no
    FROM feed_lines WHERE order_src_id IS NOT NULL AND order_dt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_entity, run_no, order_src_id ORDER BY line_id DESC) = 1
), source_1 AS (
    SELECT * FROM offered WHERE run_no = 1
), clean_1 AS (
    SELECT * FROM source_1 WHERE has_ids AND order_dt > DATE '1900-01-01'
), taken_2 AS (
    SELECT * FROM offered o
    WHERE run_no = 2 AND order_dt >= ALL (SELECT max(order_dt) FROM source_1 s
                                          WHERE s.source_entity = o.source_entity GROUP BY s.source_entity)
), source_2 AS (
    SELECT s.* REPLACE (t.order_dt AS order_dt, t.revenue AS revenue, t.product_cost AS product_cost, t.profit AS profit)
    FROM source_1 s JOIN taken_2 t ON t.source_entity = s.source_entity AND t.order_src_id = s.order_src_id
    UNION ALL SELECT * FROM source_1 ANTI JOIN taken_2 USING (source_entity, order_src_id)
    UNION ALL SELECT * FROM taken_2 ANTI JOIN source_1 USING (source_entity, order_src_id)
), due_2 AS (
    SELECT * FROM source_2 s
    WHERE has_ids AND order_dt > (SELECT coalesce(max(order_dt), DATE '1900-01-01') FROM clean_1 c
                                  WHERE c.source_entity = s.source_entity)
), offers AS (
    SELECT * FROM clean_1
    UNION ALL SELECT * REPLACE (2 AS run_no) FROM due_2 ANTI JOIN clean_1 USING (source_entity, order_src_id)
    UNION ALL SELECT c.* REPLACE (d.order_dt AS order_dt, 2 AS run_no)
              FROM clean_1 c JOIN due_2 d ON d.source_entity = c.source_entity AND d.order_src_id = c.order_src_id
)
SELECT order_src_id AS order_id, order_dt, run_no, source_entity, sales_price, revenue, product_cost, profit,
       product_src_id, buyer_src_id
FROM offers WHERE has_amounts
QUALIFY row_number() OVER (PARTITION BY order_src_id, order_dt ORDER BY run_no, source_entity = 'LOCAL' DESC) = 1
