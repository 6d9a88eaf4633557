-- Containing 1 m cell (origin 0) of every point of tiles in EPSG 32610.
WITH h AS (
  SELECT DISTINCT path, scale_x, scale_y, scale_z, offset_x, offset_y, offset_z,
         coalesce(epsg, TRY_CAST(regexp_extract(crs_wkt, '(?s).*ID\["EPSG",\s*(\d+)\s*\]', 1) AS INTEGER)) AS epsg
  FROM tile_files WHERE file_signature = 'LASF'
), r AS (
  SELECT DISTINCT * FROM point_records
), p AS (
  SELECT r.tile_path AS tile_id, r.record_index AS point_id,
         r.x_raw * h.scale_x + h.offset_x AS x,
         r.y_raw * h.scale_y + h.offset_y AS y,
         r.z_raw * h.scale_z + h.offset_z AS z,
         r.classification, r.intensity, r.return_number, r.number_of_returns, r.point_source_id,
         r.gps_time, r.withheld, r.overlap, h.epsg
  FROM r JOIN h ON h.path = r.tile_path
)
SELECT tile_id, point_id, CAST(floor(x / 1.0) AS BIGINT) AS cx, CAST(floor(y / 1.0) AS BIGINT) AS cy
FROM p WHERE epsg = 32610
