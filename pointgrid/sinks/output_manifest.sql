-- Output file names of the four products per tile, mirroring the tile's folder.
WITH c AS (
  SELECT DISTINCT path AS tile_id,
         CASE WHEN strpos(path, '/') > 0 THEN regexp_extract(path, '^(.*)/[^/]*$', 1) ELSE '' END AS folder,
         regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^(.*)\.[^.]*$', 1) AS stem
  FROM tile_files WHERE regexp_matches(path, '(?i)\.la[sz]$')
), p AS (
  SELECT unnest(['dsm', 'dtm_interpolated', 'chm', 'classification_maps']) AS product
)
SELECT tile_id, product,
       'out/' || CASE WHEN folder = '' THEN '' ELSE folder || '/' END || stem || '_' || product || '.tif' AS output_path
FROM c, p
