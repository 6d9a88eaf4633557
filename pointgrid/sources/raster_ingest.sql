-- Pixels of known rasters with centre coordinates; NaN and nodata become NULL.
SELECT p.raster_id, r.tile_path AS tile_id, r.layer, p.row, p.col,
       r.origin_x + (p.col + 0.5) * r.pixel_width AS x,
       r.origin_y + (p.row + 0.5) * r.pixel_height AS y,
       CASE WHEN isnan(CAST(p.value AS DOUBLE)) THEN NULL
            WHEN r.nodata IS NOT NULL AND CAST(p.value AS DOUBLE) = r.nodata THEN NULL
            ELSE CAST(p.value AS DOUBLE) END AS value,
       r.epsg
FROM raster_pixels p JOIN layer_rasters r ON r.raster_id = p.raster_id
