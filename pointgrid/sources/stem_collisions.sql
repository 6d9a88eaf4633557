-- Tiles whose stem (case kept) is shared with another tile.
WITH c AS (
  SELECT DISTINCT path AS tile_id,
         regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^(.*)\.[^.]*$', 1) AS stem
  FROM tile_files WHERE regexp_matches(path, '(?i)\.la[sz]$')
)
SELECT tile_id, stem, n_same FROM (
  SELECT tile_id, stem, count(*) OVER (PARTITION BY stem) AS n_same FROM c
) WHERE n_same > 1
