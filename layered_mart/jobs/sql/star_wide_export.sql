SELECT fact_id, order_id, order_dt, source_entity, sales_price, revenue, product_cost, profit, shipping_type, shipping_cost,
       product_name, product_category, supplier_name, supplier_country, supplier_rating, buyer_name, buyer_country,
       branch_name, branch_region, country, city, cal_year, cal_month, iso_week
FROM mart_fact
LEFT JOIN core_supplier USING (supplier_id)
LEFT JOIN core_product USING (product_id)
LEFT JOIN core_buyer USING (buyer_id)
LEFT JOIN core_branch USING (branch_id)
LEFT JOIN core_geo USING (geo_id)
LEFT JOIN core_time USING (time_id)
