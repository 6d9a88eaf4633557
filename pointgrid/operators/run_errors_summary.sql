-- Failed runs per normalised error text (trimmed, lower case, digit runs as '#').
SELECT regexp_replace(lower(trim(error)), '[0-9]+', '#', 'g') AS error_kind, count(*) AS n_runs,
       count(DISTINCT tile_path) AS n_tiles, min(started_at) AS first_seen, max(started_at) AS last_seen
FROM product_runs WHERE NOT ok GROUP BY 1
