-- Twelve height statistics per 10 m cell from normalised heights (central moments written out).
WITH h AS (
  SELECT DISTINCT path, scale_x, scale_y, scale_z, offset_x, offset_y, offset_z
  FROM tile_files WHERE file_signature = 'LASF'
), r AS (
  SELECT DISTINCT * FROM point_records
), p AS (
  SELECT r.tile_path AS tile_id, r.record_index AS point_id,
         r.x_raw * h.scale_x + h.offset_x AS x, r.y_raw * h.scale_y + h.offset_y AS y,
         r.z_raw * h.scale_z + h.offset_z AS z, r.classification,
         CAST(floor((r.x_raw * h.scale_x + h.offset_x) / 10.0) AS BIGINT) AS cx,
         CAST(floor((r.y_raw * h.scale_y + h.offset_y) / 10.0) AS BIGINT) AS cy
  FROM r JOIN h ON h.path = r.tile_path
), occ AS (
  SELECT DISTINCT tile_id, cx, cy FROM p
), gr AS (
  SELECT * FROM p WHERE classification IN (2, 9)
), offs AS (
  SELECT dx, dy FROM range(-2, 3) a(dx), range(-2, 3) b(dy) WHERE NOT (abs(dx) = 2 AND abs(dy) = 2)
), cand AS (
  SELECT gr.tile_id, gr.point_id, gr.z, gr.cx + offs.dx AS cx, gr.cy + offs.dy AS cy,
         (gr.x - ((gr.cx + offs.dx) + 0.5) * 10.0) * (gr.x - ((gr.cx + offs.dx) + 0.5) * 10.0)
         + (gr.y - ((gr.cy + offs.dy) + 0.5) * 10.0) * (gr.y - ((gr.cy + offs.dy) + 0.5) * 10.0) AS d2
  FROM gr, offs
), knn AS (
  SELECT * FROM (
    SELECT c.*, row_number() OVER (PARTITION BY c.tile_id, c.cx, c.cy ORDER BY c.d2, c.point_id) AS rank
    FROM cand c SEMI JOIN occ o ON o.tile_id = c.tile_id AND o.cx = c.cx AND o.cy = c.cy
    WHERE c.d2 < 400.0
  ) WHERE rank <= 6
), near AS (
  SELECT tile_id, cx, cy,
         coalesce(arg_min(z, point_id) FILTER (WHERE d2 = 0),
                  sum(z / d2) FILTER (WHERE d2 > 0) / sum(1 / d2) FILTER (WHERE d2 > 0)) AS terrain,
         CAST(count(*) AS INTEGER) AS n_neighbours
  FROM knn GROUP BY ALL
), lonely AS (
  SELECT o.* FROM occ o
  WHERE o.tile_id IN (SELECT tile_id FROM gr)
    AND NOT EXISTS (SELECT 1 FROM near n WHERE n.tile_id = o.tile_id AND n.cx = o.cx AND n.cy = o.cy)
), far AS (
  SELECT tile_id, cx, cy, z AS terrain, 0 AS n_neighbours FROM (
    SELECT l.tile_id, l.cx, l.cy, g.z,
           row_number() OVER (PARTITION BY l.tile_id, l.cx, l.cy
                              ORDER BY (g.x - (l.cx + 0.5) * 10.0) * (g.x - (l.cx + 0.5) * 10.0)
                                       + (g.y - (l.cy + 0.5) * 10.0) * (g.y - (l.cy + 0.5) * 10.0), g.point_id) AS k
    FROM lonely l JOIN gr g ON g.tile_id = l.tile_id
  ) WHERE k = 1
), terrain AS (
  SELECT * FROM near UNION ALL SELECT * FROM far
), hts AS (
  SELECT p.tile_id, p.point_id, p.cx, p.cy, p.z - t.terrain AS h, p.classification
  FROM p JOIN terrain t ON t.tile_id = p.tile_id AND t.cx = p.cx AND t.cy = p.cy
)
SELECT tile_id, cx, cy, n, zmax, zmean, zsd,
       CASE WHEN zsd > 0 THEN m3 / pow(zsd, 3) END AS zskew,
       CASE WHEN zsd > 0 THEN m4 / pow(zsd, 4) - 3 END AS zkurtosis,
       zmin, zq10, zq25, zq50, zq75, zq90, zq95
FROM (
  SELECT s.*, (SELECT avg(pow(q.h - s.zmean, 3)) FROM hts q WHERE q.tile_id = s.tile_id AND q.cx = s.cx AND q.cy = s.cy) AS m3,
         (SELECT avg(pow(q.h - s.zmean, 4)) FROM hts q WHERE q.tile_id = s.tile_id AND q.cx = s.cx AND q.cy = s.cy) AS m4
  FROM (
    SELECT tile_id, cx, cy, count(*) AS n, max(h) AS zmax, avg(h) AS zmean, stddev_samp(h) AS zsd, min(h) AS zmin,
           quantile_cont(h, 0.10) AS zq10, quantile_cont(h, 0.25) AS zq25, quantile_cont(h, 0.50) AS zq50,
           quantile_cont(h, 0.75) AS zq75, quantile_cont(h, 0.90) AS zq90, quantile_cont(h, 0.95) AS zq95
    FROM hts GROUP BY tile_id, cx, cy
  ) s
)
