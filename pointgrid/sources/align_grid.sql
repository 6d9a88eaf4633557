-- Every layer raster of a tile sampled at the centres of the tile's dtm pixels (nearest pixel).
WITH t AS (
  SELECT tile_path, origin_x AS tox, origin_y AS toy, pixel_width AS tpw, pixel_height AS tph, width, height
  FROM layer_rasters WHERE layer = 'dtm'
), tp AS (
  SELECT t.tile_path, CAST(rr.r AS INTEGER) AS row, CAST(cc.c AS INTEGER) AS col,
         t.tox + (cc.c + 0.5) * t.tpw AS X, t.toy + (rr.r + 0.5) * t.tph AS Y
  FROM t, LATERAL range(0, t.height) rr(r), LATERAL range(0, t.width) cc(c)
), s AS (
  SELECT tp.tile_path, l.layer, tp.row, tp.col, l.raster_id, l.nodata, l.width, l.height,
         CAST(floor((tp.X - l.origin_x) / l.pixel_width) AS INTEGER) AS scol,
         CAST(floor((tp.Y - l.origin_y) / l.pixel_height) AS INTEGER) AS srow
  FROM tp JOIN layer_rasters l ON l.tile_path = tp.tile_path
)
SELECT s.tile_path AS tile_id, s.layer, s.row, s.col,
       CASE WHEN p.value IS NULL OR isnan(CAST(p.value AS DOUBLE)) THEN NULL
            WHEN s.nodata IS NOT NULL AND CAST(p.value AS DOUBLE) = s.nodata THEN NULL
            ELSE CAST(p.value AS DOUBLE) END AS value
FROM s LEFT JOIN raster_pixels p
  ON p.raster_id = s.raster_id AND p.row = s.srow AND p.col = s.scol
     AND s.scol BETWEEN 0 AND s.width - 1 AND s.srow BETWEEN 0 AND s.height - 1
