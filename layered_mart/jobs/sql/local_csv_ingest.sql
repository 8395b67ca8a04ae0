SELECT * EXCLUDE (source_entity, well_formed) FROM csv_records WHERE well_formed AND source_entity = 'LOCAL'
