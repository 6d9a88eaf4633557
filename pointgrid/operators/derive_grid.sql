-- Each layer's own grid from its non-noise points in UTM tiles (origin at the minimum).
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
), l AS (
  SELECT tile_id, x, y, 'dsm' AS layer FROM p WHERE epsg = 32610 AND classification NOT IN (7, 18)
  UNION ALL
  SELECT tile_id, x, y, CASE classification WHEN 1 THEN 'pnc' WHEN 2 THEN 'dtm' WHEN 3 THEN 'lvm' WHEN 4 THEN 'mvm'
      WHEN 5 THEN 'hvm' WHEN 6 THEN 'bm' WHEN 9 THEN 'wm' WHEN 17 THEN 'bdm' WHEN 20 THEN 'igm'
      WHEN 21 THEN 'sm' WHEN 22 THEN 'tem' END
  FROM p WHERE epsg = 32610 AND classification IN (1, 2, 3, 4, 5, 6, 9, 17, 20, 21, 22)
)
SELECT tile_id, layer, min(x) AS origin_x, min(y) AS origin_y,
       CAST(floor((max(x) - min(x)) / 1.0) AS BIGINT) + 1 AS width,
       CAST(floor((max(y) - min(y)) / 1.0) AS BIGINT) + 1 AS height, CAST(1.0 AS DOUBLE) AS res_x, CAST(1.0 AS DOUBLE) AS res_y
FROM l GROUP BY tile_id, layer
