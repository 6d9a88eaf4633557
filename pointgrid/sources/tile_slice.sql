-- Tiles at sorted positions 3 <= pos < 13, paths compared component by component.
WITH c AS (
  SELECT DISTINCT path AS tile_id FROM tile_files WHERE regexp_matches(path, '(?i)\.la[sz]$')
), o AS (
  SELECT tile_id, row_number() OVER (ORDER BY string_split(tile_id, '/')) - 1 AS pos FROM c
)
SELECT tile_id, pos FROM o WHERE pos >= 3 AND pos < 13
