SELECT country, city, insert_dt, false AS is_new FROM core_geo
UNION ALL
SELECT *, TIMESTAMP '2025-01-01', true
FROM (SELECT dim_country, dim_city FROM feed_lines EXCEPT SELECT country, city FROM core_geo)
