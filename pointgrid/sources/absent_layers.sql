-- Layers a tile with a dtm raster lacks (no raster, or no valued pixel), sized like the dtm.
WITH t AS (
  SELECT tile_path AS tile_id, width, height FROM layer_rasters WHERE layer = 'dtm'
), names AS (
  SELECT unnest(['dsm', 'dtm', 'pnc', 'lvm', 'mvm', 'hvm', 'bm', 'wm', 'bdm', 'igm', 'sm', 'tem']) AS layer
), present AS (
  SELECT DISTINCT r.tile_path AS tile_id, r.layer
  FROM layer_rasters r JOIN raster_pixels p USING (raster_id)
  WHERE NOT isnan(CAST(p.value AS DOUBLE)) AND (r.nodata IS NULL OR CAST(p.value AS DOUBLE) <> r.nodata)
)
SELECT t.tile_id, n.layer, t.width, t.height, CAST(t.width AS BIGINT) * t.height AS n_missing
FROM t, names n
WHERE NOT EXISTS (SELECT 1 FROM present pr WHERE pr.tile_id = t.tile_id AND pr.layer = n.layer)
