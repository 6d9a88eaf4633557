-- One sign-off line per catalogued tile: status, stale header, repeats, noise, unknown codes, withheld.
WITH c AS (
  SELECT DISTINCT * FROM tile_files WHERE regexp_matches(path, '(?i)\.la[sz]$')
), rec AS (
  SELECT tile_path, record_index, count(*) AS copies, any_value(classification) AS classification,
         any_value(withheld) AS withheld
  FROM point_records GROUP BY tile_path, record_index
), content AS (
  SELECT tile_path, count(*) AS n, sum(copies - 1) AS n_repeated,
         count(*) FILTER (WHERE classification IN (7, 18)) AS noise,
         count(*) FILTER (WHERE classification NOT IN (SELECT code FROM class_codes)) AS unknown,
         count(*) FILTER (WHERE withheld) AS withheld
  FROM rec GROUP BY tile_path
), h AS (
  SELECT path, scale_x, scale_y, scale_z, offset_x, offset_y, offset_z FROM c WHERE file_signature = 'LASF'
), b AS (
  SELECT r.tile_path, min(r.x_raw * h.scale_x + h.offset_x) AS x0, max(r.x_raw * h.scale_x + h.offset_x) AS x1,
         min(r.y_raw * h.scale_y + h.offset_y) AS y0, max(r.y_raw * h.scale_y + h.offset_y) AS y1,
         min(r.z_raw * h.scale_z + h.offset_z) AS z0, max(r.z_raw * h.scale_z + h.offset_z) AS z1
  FROM point_records r JOIN h ON h.path = r.tile_path GROUP BY r.tile_path
), j AS (
  SELECT c.path AS tile_id, c.*, coalesce(ct.n, 0) AS n_points, ct.n_repeated, ct.noise, ct.unknown,
         ct.withheld AS n_wh, b.x0, b.x1, b.y0, b.y1, b.z0, b.z1,
         coalesce(c.epsg, TRY_CAST(regexp_extract(c.crs_wkt, '(?s).*ID\["EPSG",\s*(\d+)\s*\]', 1) AS INTEGER)) AS src,
         (375 + (CASE c.point_format WHEN 0 THEN 20 WHEN 1 THEN 28 WHEN 2 THEN 26 WHEN 3 THEN 34
                                    WHEN 6 THEN 30 WHEN 7 THEN 36 WHEN 8 THEN 38 END) * c.point_count)
               / (CASE WHEN lower(regexp_extract(c.path, '\.([^.]*)$', 1)) = 'laz' THEN 10.0 ELSE 1.0 END) AS need,
         EXISTS (SELECT 1 FROM point_records g WHERE g.tile_path = c.path AND g.classification = 2) AS has_ground
  FROM c LEFT JOIN content ct ON ct.tile_path = c.path LEFT JOIN b ON b.tile_path = c.path
)
SELECT tile_id,
       CASE WHEN file_signature <> 'LASF' THEN 'not_lidar' WHEN size_bytes < need THEN 'truncated'
            WHEN src IS NULL THEN 'no_crs' WHEN n_points = 0 THEN 'no_points'
            WHEN NOT has_ground THEN 'no_ground' END IS NULL AS ok,
       CASE WHEN file_signature <> 'LASF' THEN 'not_lidar' WHEN size_bytes < need THEN 'truncated'
            WHEN src IS NULL THEN 'no_crs' WHEN n_points = 0 THEN 'no_points'
            WHEN NOT has_ground THEN 'no_ground' END AS error,
       CASE WHEN x0 IS NULL THEN NULL
            ELSE min_x IS NULL OR abs(min_x - x0) > scale_x OR max_x IS NULL OR abs(max_x - x1) > scale_x
              OR min_y IS NULL OR abs(min_y - y0) > scale_y OR max_y IS NULL OR abs(max_y - y1) > scale_y
              OR min_z IS NULL OR abs(min_z - z0) > scale_z OR max_z IS NULL OR abs(max_z - z1) > scale_z END AS stale,
       CAST(n_points AS BIGINT) AS n_points,
       CAST(coalesce(n_repeated, 0) AS BIGINT) AS n_repeated,
       CASE WHEN n_points > 0 THEN noise / n_points END AS noise_share,
       CAST(coalesce(unknown, 0) AS BIGINT) AS n_unknown_class,
       CAST(coalesce(n_wh, 0) AS BIGINT) AS n_withheld
FROM j
