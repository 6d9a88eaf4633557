-- Band numbers of each tile's class map: the combined map (code 0) is band 1, present
-- classes follow in code order without gaps.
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
), masks AS (
  SELECT tile_id, cx, cy,
         CAST(CASE WHEN pnc IS NULL THEN 0 ELSE 1 END AS SMALLINT) AS m1, CAST(CASE WHEN dtm IS NULL THEN 0 ELSE 2 END AS SMALLINT) AS m2,
         CAST(CASE WHEN lvm IS NULL THEN 0 ELSE 3 END AS SMALLINT) AS m3, CAST(CASE WHEN mvm IS NULL THEN 0 ELSE 4 END AS SMALLINT) AS m4,
         CAST(CASE WHEN hvm IS NULL THEN 0 ELSE 5 END AS SMALLINT) AS m5, CAST(CASE WHEN bm IS NULL THEN 0 ELSE 6 END AS SMALLINT) AS m6,
         CAST(CASE WHEN wm IS NULL THEN 0 ELSE 9 END AS SMALLINT) AS m9, CAST(CASE WHEN bdm IS NULL THEN 0 ELSE 17 END AS SMALLINT) AS m17,
         CAST(CASE WHEN igm IS NULL THEN 0 ELSE 20 END AS SMALLINT) AS m20, CAST(CASE WHEN sm IS NULL THEN 0 ELSE 21 END AS SMALLINT) AS m21,
         CAST(CASE WHEN tem IS NULL THEN 0 ELSE 22 END AS SMALLINT) AS m22
  FROM layers
), bp AS (
  SELECT m.tile_id, CAST(c.code AS SMALLINT) AS code,
         bool_or(CASE c.code WHEN 1 THEN m.m1 WHEN 2 THEN m.m2 WHEN 3 THEN m.m3
                             WHEN 4 THEN m.m4 WHEN 5 THEN m.m5 ELSE m.m6 END <> 0) AS present
  FROM masks m, range(1, 7) c(code)
  GROUP BY m.tile_id, c.code
), b AS (
  SELECT tile_id, code FROM bp WHERE present
  UNION ALL
  SELECT DISTINCT tile_id, CAST(0 AS SMALLINT) AS code FROM bp
)
SELECT tile_id, code,
       CAST(row_number() OVER (PARTITION BY tile_id ORDER BY code) AS INTEGER) AS band,
       CAST(count(*) OVER (PARTITION BY tile_id) AS INTEGER) AS n_bands
FROM b
