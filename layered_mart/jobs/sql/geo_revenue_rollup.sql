SELECT order_year, geo_level,
       CASE WHEN geo_level <> 'total' THEN coalesce(country, 'N/A') END AS country,
       CASE WHEN geo_level = 'city' THEN coalesce(city, 'N/A') END AS city,
       count(*) AS fact_rows, count(DISTINCT buyer_id) AS buyers,
       sum(revenue)::DECIMAL(20, 2) AS revenue, sum(profit)::DECIMAL(20, 2) AS profit
FROM (SELECT *, year(order_dt)::INT AS order_year, unnest(['city', 'country', 'total']) AS geo_level FROM mart_fact)
LEFT JOIN core_geo USING (geo_id)
GROUP BY ALL
