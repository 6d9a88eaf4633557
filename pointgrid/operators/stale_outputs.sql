-- Successful outputs made with other parameters and not remade with the prevailing set.
WITH p AS (
  SELECT params_hash FROM product_runs WHERE product = 'chm' AND ok
  GROUP BY params_hash ORDER BY count(*) DESC, params_hash LIMIT 1
)
SELECT r.run_id, r.tile_path, r.product, r.params_hash, r.output_path
FROM product_runs r
WHERE r.ok AND r.params_hash <> (SELECT params_hash FROM p)
  AND NOT EXISTS (SELECT 1 FROM product_runs q
                  WHERE q.ok AND q.tile_path = r.tile_path AND q.product = r.product
                    AND q.params_hash = (SELECT params_hash FROM p))
