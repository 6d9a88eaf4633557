-- Points per class over the survey with names, list membership and share.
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
), per AS (
  SELECT classification, count(*) AS n_points, count(DISTINCT tile_id) AS n_tiles FROM p GROUP BY classification
)
SELECT per.classification, cc.name, cc.code IS NOT NULL AS known, coalesce(cc.is_noise, false) AS is_noise,
       per.n_points, per.n_tiles, per.n_points / sum(per.n_points) OVER () AS share
FROM per LEFT JOIN class_codes cc ON cc.code = per.classification
