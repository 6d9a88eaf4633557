-- Lidar tiles of the catalogue without any point record.
SELECT DISTINCT path AS tile_id, point_count AS header_count
FROM tile_files
WHERE regexp_matches(path, '(?i)\.la[sz]$') AND file_signature = 'LASF'
  AND path NOT IN (SELECT DISTINCT tile_path FROM point_records)
