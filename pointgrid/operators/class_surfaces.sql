-- Highest z of each class layer reaching each 1 m cell, per tile.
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
), offs AS (
  SELECT dx, dy FROM range(-2, 3) a(dx), range(-2, 3) b(dy) WHERE NOT (abs(dx) = 2 AND abs(dy) = 2)
), g AS (
  SELECT * FROM p WHERE epsg = 32610 AND classification NOT IN (7, 18)
), e AS (
  SELECT g.tile_id, g.point_id, g.z, g.classification,
         CAST(floor(g.x) AS BIGINT) + offs.dx AS cx, CAST(floor(g.y) AS BIGINT) + offs.dy AS cy,
         (g.x - (CAST(floor(g.x) AS BIGINT) + offs.dx + 0.5)) * (g.x - (CAST(floor(g.x) AS BIGINT) + offs.dx + 0.5))
         + (g.y - (CAST(floor(g.y) AS BIGINT) + offs.dy + 0.5)) * (g.y - (CAST(floor(g.y) AS BIGINT) + offs.dy + 0.5)) AS d2
  FROM g, offs
), reach AS (
  SELECT * FROM e WHERE d2 < 4.0
)
SELECT tile_id, cx, cy,
       max(z) FILTER (WHERE classification = 1) AS pnc, max(z) FILTER (WHERE classification = 3) AS lvm,
       max(z) FILTER (WHERE classification = 4) AS mvm, max(z) FILTER (WHERE classification = 5) AS hvm,
       max(z) FILTER (WHERE classification = 6) AS bm, max(z) FILTER (WHERE classification = 9) AS wm,
       max(z) FILTER (WHERE classification = 17) AS bdm, max(z) FILTER (WHERE classification = 20) AS igm,
       max(z) FILTER (WHERE classification = 21) AS sm, max(z) FILTER (WHERE classification = 22) AS tem
FROM reach GROUP BY tile_id, cx, cy
