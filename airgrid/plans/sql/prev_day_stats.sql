-- uses: _chain
, daily AS (
  SELECT site_code, CAST(ts AS DATE) AS d, avg(value) AS prev_mean, sum(value) AS prev_sum, min(value) AS prev_min,
         max(value) AS prev_max, stddev_pop(value) AS prev_std
  FROM ds GROUP BY site_code, CAST(ts AS DATE)
), prev AS (
  SELECT x.site_code, x.ts, x.value AS y,
    (SELECT max(d.d) FROM daily d WHERE d.site_code = x.site_code AND d.d < CAST(x.ts AS DATE)) AS pd
  FROM ds x
)
SELECT p.site_code, p.ts, p.y, d.prev_mean, d.prev_sum, d.prev_min, d.prev_max, d.prev_std
FROM prev p LEFT JOIN daily d ON d.site_code = p.site_code AND d.d = p.pd
