SELECT source_entity, delivered_on, order_src_id,
       count(DISTINCT (order_dt, location, state, product_src_id, product_category, supplier_name, supplier_country,
                       supplier_rating, buyer_src_id, branch_src_id, sales_price, revenue, product_cost, profit)) AS variants,
       min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM feed_lines WHERE order_src_id IS NOT NULL
GROUP BY ALL HAVING variants > 1
