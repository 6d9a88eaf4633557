-- Catalogued tiles without a successful chm made with the prevailing parameter set.
WITH p AS (
  SELECT params_hash FROM product_runs WHERE product = 'chm' AND ok
  GROUP BY params_hash ORDER BY count(*) DESC, params_hash LIMIT 1
), c AS (
  SELECT DISTINCT path AS tile_id FROM tile_files WHERE regexp_matches(path, '(?i)\.la[sz]$')
)
SELECT tile_id FROM c
WHERE tile_id NOT IN (SELECT tile_path FROM product_runs
                      WHERE product = 'chm' AND ok AND params_hash = (SELECT params_hash FROM p))
