-- State of the latest run start per tile, parameter set and kind.
WITH k AS (
  SELECT *, CASE WHEN product = 'metrics' OR starts_with(product, 'z') THEN 'metrics' ELSE 'products' END AS kind
  FROM product_runs
), last AS (
  SELECT tile_path, params_hash, kind, max(started_at) AS last_started FROM k GROUP BY ALL
)
SELECT l.tile_path, l.params_hash, l.kind, l.last_started,
       bool_and(k.ok) AS ok, count(*) FILTER (WHERE k.ok) AS n_outputs,
       min(k.error) FILTER (WHERE NOT k.ok) AS error
FROM last l JOIN k ON k.tile_path = l.tile_path AND k.params_hash = l.params_hash AND k.kind = l.kind
                  AND k.started_at = l.last_started
GROUP BY l.tile_path, l.params_hash, l.kind, l.last_started
