-- Delivery delay in days after the acquisition day (midnight UTC), per acquisition day.
WITH c AS (
  SELECT DISTINCT path, acquired_on, delivered_at FROM tile_files WHERE regexp_matches(path, '(?i)\.la[sz]$')
), l AS (
  SELECT acquired_on,
         (epoch_us(delivered_at) - CAST(date_diff('day', DATE '1970-01-01', acquired_on) AS BIGINT) * 86400000000) / 86400e6 AS lag_days
  FROM c
)
SELECT acquired_on, count(*) AS n_tiles, max(lag_days) AS max_lag_days, count(*) FILTER (WHERE lag_days > 7) AS n_late
FROM l GROUP BY acquired_on
