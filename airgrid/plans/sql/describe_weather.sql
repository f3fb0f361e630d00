-- uses: _chain
, long AS (UNPIVOT weather ON wind_dir, wind_speed, temperature, pressure, rel_hum INTO NAME "column" VALUE value)
SELECT "column", count(value)::BIGINT AS n, avg(value) AS mean, stddev_samp(value) AS sd, min(value) AS min,
  quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM long WHERE value IS NOT NULL GROUP BY "column"
