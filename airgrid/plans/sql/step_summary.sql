-- uses: _chain
, steps AS (
  SELECT site_code, ts, temperature AS value, lag(temperature) OVER (PARTITION BY site_code ORDER BY ts) AS prev FROM weather
), jumps AS (SELECT *, abs(value - prev) AS diff FROM steps WHERE abs(value - prev) > 5)
SELECT site_code, CAST(hour(ts) AS INTEGER) AS hour, count(*)::BIGINT AS jumps,
  avg(CASE WHEN prev < value THEN 1.0 ELSE 0.0 END) AS rise_share, count(*) FILTER (WHERE diff > 20)::BIGINT AS big_jumps
FROM jumps GROUP BY site_code, hour(ts)
