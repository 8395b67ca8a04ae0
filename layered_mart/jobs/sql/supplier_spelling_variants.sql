-- DuckDB lower-cases letter by letter, so this differs from full Unicode casing for a final sigma or a dotted I.
SELECT *, first_value(supplier_name) OVER commonest AS preferred_name,
       first_value(supplier_country) OVER commonest AS preferred_country
FROM (SELECT supplier_name, supplier_country, count(*) AS feed_rows FROM feed_lines GROUP BY ALL)
WHERE supplier_name IS NOT NULL AND supplier_country IS NOT NULL
WINDOW supplier AS (PARTITION BY nfc_normalize(lower(trim(supplier_name, ' '))),
                                 nfc_normalize(lower(trim(supplier_country, ' ')))),
       commonest AS (supplier ORDER BY feed_rows DESC, supplier_name, supplier_country)
QUALIFY count(*) OVER supplier > 1
