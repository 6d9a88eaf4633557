-- Land cover of one seamless survey grid: tallest vegetation/building class, else the ground split.
WITH h AS (
  SELECT DISTINCT path, scale_x, scale_y, scale_z, offset_x, offset_y, offset_z,
         coalesce(epsg, TRY_CAST(regexp_extract(crs_wkt, '(?s).*ID\["EPSG",\s*(\d+)\s*\]', 1) AS INTEGER)) AS epsg
  FROM tile_files WHERE file_signature = 'LASF'
), r AS (
  SELECT DISTINCT * FROM point_records
), p AS (
  SELECT r.tile_path AS tile_id, r.record_index AS point_id,
         r.x_raw * h.scale_x + h.offset_x AS x, r.y_raw * h.scale_y + h.offset_y AS y,
         r.z_raw * h.scale_z + h.offset_z AS z, r.classification, h.epsg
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
), agg AS (
  SELECT cx, cy, max(z) AS dsm,
         coalesce(arg_min(z, (tile_id, point_id)) FILTER (WHERE classification = 2 AND d2 = 0),
                  sum(z / sqrt(d2)) FILTER (WHERE classification = 2 AND d2 > 0)
                  / sum(1 / sqrt(d2)) FILTER (WHERE classification = 2 AND d2 > 0)) AS dtm,
         max(z) FILTER (WHERE classification = 1) AS pnc, max(z) FILTER (WHERE classification = 3) AS lvm,
         max(z) FILTER (WHERE classification = 4) AS mvm, max(z) FILTER (WHERE classification = 5) AS hvm,
         max(z) FILTER (WHERE classification = 6) AS bm
  FROM reach GROUP BY cx, cy
)
SELECT cx, cy,
       CAST(coalesce(CASE WHEN lvm IS NULL AND mvm IS NULL AND hvm IS NULL AND bm IS NULL THEN NULL
            WHEN lvm = greatest(lvm, mvm, hvm, bm) THEN 3 WHEN mvm = greatest(lvm, mvm, hvm, bm) THEN 4
            WHEN hvm = greatest(lvm, mvm, hvm, bm) THEN 5 ELSE 6 END,
                     CASE WHEN dtm IS NOT NULL AND dsm IS NOT NULL AND abs(dsm - dtm) <= 0.5 + 1e-9 THEN 2
                          WHEN dtm IS NOT NULL OR pnc IS NOT NULL THEN 1 ELSE 0 END) AS SMALLINT) AS land_cover
FROM agg
