-- Source CRS from the listing code or the last EPSG id in the WKT; outputs keep it.
WITH c AS (
  SELECT DISTINCT path, epsg, crs_wkt FROM tile_files WHERE regexp_matches(path, '(?i)\.la[sz]$')
), s AS (
  SELECT path AS tile_id,
         coalesce(epsg, TRY_CAST(regexp_extract(crs_wkt, '(?s).*ID\["EPSG",\s*(\d+)\s*\]', 1) AS INTEGER)) AS source_epsg
  FROM c
)
SELECT tile_id, source_epsg, source_epsg AS output_epsg, source_epsg IS NOT NULL AS crs_known,
       coalesce(source_epsg = 4326, false) AS geographic
FROM s
