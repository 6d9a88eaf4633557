-- Distinct records per tile and class code missing from the class list.
SELECT tile_path, classification, count(DISTINCT record_index) AS n_records
FROM point_records
WHERE classification NOT IN (SELECT code FROM class_codes)
GROUP BY tile_path, classification
