-- (tile_path, record_index) pairs read more than once.
SELECT tile_path, record_index, count(*) AS copies
FROM point_records GROUP BY tile_path, record_index HAVING count(*) > 1
