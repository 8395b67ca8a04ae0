-- Every data line of the CSV files with its typed fields, which count only if it is well_formed.
WITH split AS (
    SELECT *, regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){15}') AS has_15_fields,
           [CASE WHEN f = '' THEN NULL WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS field
    FROM csv_lines WHERE line_no <> 1
), typed AS (
    SELECT *,
           [try_cast(regexp_extract(f, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) FOR f IN field] AS id,
           [regexp_extract(f, '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1) FOR f IN field] AS number
    FROM split
), named AS (
    SELECT file_name, line_no, source_entity, has_15_fields, field,
           id[1] AS order_src_id,
           CASE WHEN trim(field[2]) >= '0001'
                THEN try_cast(regexp_extract(field[2], '^ *([0-9]{4}-[0-9]{2}-[0-9]{2}) *$', 1) AS DATE) END AS order_dt,
           field[3] AS location, field[4] AS state, id[5] AS product_src_id, field[6] AS product_category,
           field[7] AS supplier_name, field[8] AS supplier_country,
           try_cast(number[9] AS DECIMAL(2, 1)) AS supplier_rating, id[10] AS buyer_src_id, id[11] AS branch_src_id,
           try_cast(number[12] AS DECIMAL(10, 2)) AS sales_price, try_cast(number[13] AS DECIMAL(10, 2)) AS revenue,
           try_cast(number[14] AS DECIMAL(10, 2)) AS product_cost, try_cast(number[15] AS DECIMAL(10, 2)) AS profit
    FROM typed
)
SELECT * EXCLUDE (has_15_fields, field),
       has_15_fields AND [field[n] IS NULL FOR n IN [1, 2, 5, 9, 10, 11, 12, 13, 14, 15]] = [
           order_src_id IS NULL, order_dt IS NULL, product_src_id IS NULL, supplier_rating IS NULL,
           buyer_src_id IS NULL, branch_src_id IS NULL,
           sales_price IS NULL, revenue IS NULL, product_cost IS NULL, profit IS NULL
       ] AS well_formed
FROM named
