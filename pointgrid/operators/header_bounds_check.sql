-- Header bounds and point count of each tile against its decoded points.
WITH h AS (
  SELECT DISTINCT path, scale_x, scale_y, scale_z, offset_x, offset_y, offset_z,
         coalesce(epsg, TRY_CAST(regexp_extract(crs_wkt, '(?s).*ID\["EPSG",\s*(\d+)\s*\]', 1) AS INTEGER)) AS epsg
  FROM tile_files WHERE file_signature = 'LASF'
), r AS (
  SELECT DISTINCT * FROM point_records
), p AS (
  SELECT r.tile_path AS tile_id, r.record_index AS point_id,
         r.x_raw * h.scale_x + h.offset_x AS x, r.y_raw * h.scale_y + h.offset_y AS y,
         r.z_raw * h.scale_z + h.offset_z AS z, r.classification, r.return_number, r.number_of_returns,
         r.point_source_id, r.gps_time, r.withheld, r.overlap, h.epsg
  FROM r JOIN h ON h.path = r.tile_path
), b AS (
  SELECT tile_id, count(*) AS n_points, min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y,
         min(z) AS min_z, max(z) AS max_z FROM p GROUP BY tile_id
), c AS (
  SELECT DISTINCT path, point_count, scale_x, scale_y, scale_z, min_x AS hx0, max_x AS hx1, min_y AS hy0,
         max_y AS hy1, min_z AS hz0, max_z AS hz1
  FROM tile_files WHERE regexp_matches(path, '(?i)\.la[sz]$')
)
SELECT b.tile_id, b.n_points, c.point_count AS header_count, b.min_x, b.max_x, b.min_y, b.max_y, b.min_z, b.max_z,
       coalesce(hx0 IS NULL OR abs(hx0 - b.min_x) > scale_x OR hx1 IS NULL OR abs(hx1 - b.max_x) > scale_x
             OR hy0 IS NULL OR abs(hy0 - b.min_y) > scale_y OR hy1 IS NULL OR abs(hy1 - b.max_y) > scale_y
             OR hz0 IS NULL OR abs(hz0 - b.min_z) > scale_z OR hz1 IS NULL OR abs(hz1 - b.max_z) > scale_z, true) AS stale,
       c.point_count <> b.n_points AS count_mismatch
FROM b JOIN c ON c.path = b.tile_id
