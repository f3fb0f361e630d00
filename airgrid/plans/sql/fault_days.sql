-- uses: _chain
, steps AS (
  SELECT site_code, ts, temperature AS value, lag(temperature) OVER (PARTITION BY site_code ORDER BY ts) AS prev FROM weather
)
SELECT site_code, CAST(ts AS DATE) AS date, count(*)::BIGINT AS jumps FROM steps WHERE abs(value - prev) > 20 GROUP BY ALL
