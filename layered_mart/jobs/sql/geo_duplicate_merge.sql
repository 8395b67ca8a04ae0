SELECT transaction_id, geo_id AS old_geo_id, survivor_id AS geo_id, country, city
FROM core_fact
JOIN (SELECT *, max(geo_id) OVER (PARTITION BY country, city) AS survivor_id FROM core_geo QUALIFY geo_id < survivor_id)
USING (geo_id)
