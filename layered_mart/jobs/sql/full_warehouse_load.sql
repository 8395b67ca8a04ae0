SELECT order_src_id AS order_id, order_dt, source_entity, sales_price, revenue, product_cost, profit,
       product_src_id, buyer_src_id, branch_src_id,
       dim_supplier_name AS supplier_name, dim_supplier_country AS supplier_country, best_rating AS supplier_rating,
       dim_country AS country, dim_city AS city, year(order_dt)::INT AS cal_year, quarter(order_dt)::INT AS cal_quarter
FROM (
    SELECT *, max(CASE WHEN supplier_rating BETWEEN 1 AND 5 THEN supplier_rating END)
                  OVER (PARTITION BY dim_supplier_name, dim_supplier_country) AS best_rating
    FROM feed_orders WHERE has_ids AND order_dt > DATE '1900-01-01'
)
WHERE has_amounts
QUALIFY row_number() OVER (PARTITION BY order_src_id, order_dt ORDER BY source_entity = 'LOCAL' DESC) = 1
