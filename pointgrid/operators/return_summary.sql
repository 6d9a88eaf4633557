-- Single, first, last and intermediate returns per tile.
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
)
SELECT tile_id, count(*) AS n_points, count(*) FILTER (WHERE number_of_returns = 1) AS n_single,
       count(*) FILTER (WHERE number_of_returns > 1 AND return_number = 1) AS n_first,
       count(*) FILTER (WHERE number_of_returns > 1 AND return_number = number_of_returns) AS n_last,
       count(*) FILTER (WHERE number_of_returns > 1 AND return_number <> 1 AND return_number <> number_of_returns) AS n_intermediate,
       max(number_of_returns) AS max_returns
FROM p GROUP BY tile_id
