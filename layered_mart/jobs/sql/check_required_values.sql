WITH cells AS (
    SELECT 'LOCAL' AS source_entity, *
    FROM (SELECT delivered_on, COLUMNS(* EXCLUDE (line_id, delivered_on)) IS NULL FROM local_feed)
    UNPIVOT (missing FOR column_name IN (* EXCLUDE (delivered_on)))
    UNION ALL
    SELECT 'GLOBAL', *
    FROM (SELECT delivered_on, COLUMNS(* EXCLUDE (line_id, delivered_on)) IS NULL FROM global_feed)
    UNPIVOT (missing FOR column_name IN (* EXCLUDE (delivered_on)))
)
SELECT source_entity, delivered_on, column_name, column_name NOT IN ('state', 'supplier_rating') AS required,
       count(*) AS total_rows, count(*) FILTER (missing) AS null_rows
FROM cells GROUP BY ALL
