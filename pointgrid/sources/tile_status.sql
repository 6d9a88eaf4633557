-- First failing check per catalogued tile: not_lidar, truncated, no_crs, no_points, no_ground.
WITH c AS (
  SELECT DISTINCT * FROM tile_files WHERE regexp_matches(path, '(?i)\.la[sz]$')
), s AS (
  SELECT tile_path, count(DISTINCT record_index) AS n_points, bool_or(classification = 2) AS has_ground
  FROM point_records GROUP BY tile_path
), j AS (
  SELECT c.path AS tile_id, c.file_signature, c.size_bytes,
         coalesce(s.n_points, 0) AS n, coalesce(s.has_ground, false) AS g,
         coalesce(c.epsg, TRY_CAST(regexp_extract(c.crs_wkt, '(?s).*ID\["EPSG",\s*(\d+)\s*\]', 1) AS INTEGER)) AS src,
         (375 + (CASE c.point_format WHEN 0 THEN 20 WHEN 1 THEN 28 WHEN 2 THEN 26 WHEN 3 THEN 34
                                    WHEN 6 THEN 30 WHEN 7 THEN 36 WHEN 8 THEN 38 END) * c.point_count)
               / (CASE WHEN lower(regexp_extract(c.path, '\.([^.]*)$', 1)) = 'laz' THEN 10.0 ELSE 1.0 END) AS need
  FROM c LEFT JOIN s ON s.tile_path = c.path
), e AS (
  SELECT *, CASE WHEN file_signature <> 'LASF' THEN 'not_lidar'
                 WHEN size_bytes < need THEN 'truncated'
                 WHEN src IS NULL THEN 'no_crs'
                 WHEN n = 0 THEN 'no_points'
                 WHEN NOT g THEN 'no_ground' END AS err
  FROM j
)
SELECT tile_id, err IS NULL AS ok, err AS error, CAST(n AS BIGINT) AS n_points FROM e
