SELECT * EXCLUDE (source_entity, well_formed) RENAME (location AS country, state AS city)
FROM csv_records WHERE well_formed AND source_entity = 'GLOBAL'
