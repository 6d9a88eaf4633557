-- Cells, area (1 m cells) and share of each land-cover code per tile fit for products
-- (passing every check, in EPSG 32610).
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
), rng AS (
  SELECT tile_id, CAST(floor(min(x)) AS BIGINT) AS cx0, CAST(floor(max(x)) AS BIGINT) AS cx1,
         CAST(floor(min(y)) AS BIGINT) AS cy0, CAST(floor(max(y)) AS BIGINT) AS cy1
  FROM g WHERE classification = 2 GROUP BY tile_id
), grid AS (
  SELECT rng.tile_id, xs.cx, ys.cy
  FROM rng, LATERAL range(rng.cx0, rng.cx1 + 1) xs(cx), LATERAL range(rng.cy0, rng.cy1 + 1) ys(cy)
), agg AS (
  SELECT tile_id, cx, cy, max(z) AS dsm,
         coalesce(arg_min(z, point_id) FILTER (WHERE classification = 2 AND d2 = 0),
                  sum(z / sqrt(d2)) FILTER (WHERE classification = 2 AND d2 > 0)
                  / sum(1 / sqrt(d2)) FILTER (WHERE classification = 2 AND d2 > 0)) AS dtm,
         max(z) FILTER (WHERE classification = 1) AS pnc, max(z) FILTER (WHERE classification = 3) AS lvm,
         max(z) FILTER (WHERE classification = 4) AS mvm, max(z) FILTER (WHERE classification = 5) AS hvm,
         max(z) FILTER (WHERE classification = 6) AS bm, max(z) FILTER (WHERE classification = 9) AS wm,
         max(z) FILTER (WHERE classification = 17) AS bdm, max(z) FILTER (WHERE classification = 20) AS igm,
         max(z) FILTER (WHERE classification = 21) AS sm, max(z) FILTER (WHERE classification = 22) AS tem
  FROM reach GROUP BY tile_id, cx, cy
), layers AS (
  SELECT grid.tile_id, grid.cx, grid.cy, agg.dsm, agg.dtm, agg.pnc, agg.lvm, agg.mvm, agg.hvm, agg.bm,
         agg.wm, agg.bdm, agg.igm, agg.sm, agg.tem
  FROM grid LEFT JOIN agg USING (tile_id, cx, cy)
), c AS (
  SELECT DISTINCT * FROM tile_files WHERE regexp_matches(path, '(?i)\.la[sz]$')
), s AS (
  SELECT tile_path, count(DISTINCT record_index) AS n_points, bool_or(classification = 2) AS has_ground
  FROM point_records GROUP BY tile_path
), checks AS (
  SELECT c.path AS tile_id, c.file_signature, c.size_bytes,
         coalesce(s.n_points, 0) AS n, coalesce(s.has_ground, false) AS g,
         coalesce(c.epsg, TRY_CAST(regexp_extract(c.crs_wkt, '(?s).*ID\["EPSG",\s*(\d+)\s*\]', 1) AS INTEGER)) AS src,
         (375 + (CASE c.point_format WHEN 0 THEN 20 WHEN 1 THEN 28 WHEN 2 THEN 26 WHEN 3 THEN 34
                                    WHEN 6 THEN 30 WHEN 7 THEN 36 WHEN 8 THEN 38 END) * c.point_count)
               / (CASE WHEN lower(regexp_extract(c.path, '\.([^.]*)$', 1)) = 'laz' THEN 10.0 ELSE 1.0 END) AS need
  FROM c LEFT JOIN s ON s.tile_path = c.path
), good AS (
  SELECT tile_id FROM checks
  WHERE file_signature = 'LASF' AND size_bytes >= need AND src = 32610 AND n > 0 AND g
), cover AS (
  SELECT tile_id, cx, cy,
       CAST(coalesce(CASE WHEN lvm IS NULL AND mvm IS NULL AND hvm IS NULL AND bm IS NULL THEN NULL
            WHEN lvm = greatest(lvm, mvm, hvm, bm) THEN 3 WHEN mvm = greatest(lvm, mvm, hvm, bm) THEN 4
            WHEN hvm = greatest(lvm, mvm, hvm, bm) THEN 5 ELSE 6 END,
                     CASE WHEN dtm IS NOT NULL AND dsm IS NOT NULL AND abs(dsm - dtm) <= 0.5 + 1e-9 THEN 2
                          WHEN dtm IS NOT NULL OR pnc IS NOT NULL THEN 1 ELSE 0 END) AS SMALLINT) AS land_cover
  FROM layers
  WHERE tile_id IN (SELECT tile_id FROM good)
), per AS (
  SELECT tile_id, land_cover, count(*) AS n_cells FROM cover GROUP BY tile_id, land_cover
)
SELECT tile_id, land_cover, n_cells, CAST(n_cells AS DOUBLE) * 1.0 AS area,
       n_cells / sum(n_cells) OVER (PARTITION BY tile_id) AS share
FROM per
