-- Seconds per successful output, per product, with the interpolated median.
WITH s AS (
  SELECT product, (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS seconds
  FROM product_runs WHERE ok AND finished_at IS NOT NULL
)
SELECT product, count(*) AS n, avg(seconds) AS mean_s, max(seconds) AS max_s,
       quantile_cont(seconds, 0.5) AS median_s
FROM s GROUP BY product
