-- uses: _chain
, steps AS (
  SELECT site_code, ts, temperature AS value, lag(temperature) OVER (PARTITION BY site_code ORDER BY ts) AS prev FROM weather
)
SELECT site_code, ts, value, prev, abs(value - prev) AS diff FROM steps WHERE abs(value - prev) > 5
