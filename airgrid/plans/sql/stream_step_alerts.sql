-- uses: _chain
, temps AS (
  SELECT site_code, ts, (avg(value) - 32.0) * 5.0 / 9.0 AS value
  FROM listed WHERE parameter_name = 'Outdoor Temperature' AND value IS NOT NULL GROUP BY site_code, ts
), steps AS (
  SELECT site_code, ts, value, lag(value) OVER (PARTITION BY site_code ORDER BY ts) AS prev FROM temps
)
SELECT site_code, ts, value, prev, abs(value - prev) AS diff FROM steps WHERE abs(value - prev) > 5
