SELECT line_id, delivered_on, order_src_id, order_dt, location AS country, state AS city,
       product_src_id, product_category, supplier_name, supplier_country, supplier_rating,
       buyer_src_id, branch_src_id, sales_price, revenue, product_cost, profit
FROM delivered_orders
WHERE source_entity = 'GLOBAL' AND (watermark IS NULL OR order_dt >= watermark - 45)
QUALIFY delivered_on = max(delivered_on) OVER (PARTITION BY order_src_id)
