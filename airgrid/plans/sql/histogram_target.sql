-- uses: _chain
, v AS (SELECT value AS y FROM clip),
st AS (
  SELECT count(*) AS n, min(y) AS mn, max(y) AS mx, quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.75) AS q3 FROM v
), b AS (
  SELECT *, 2 * (q3 - q1) * pow(n, -1.0 / 3.0) AS h FROM st WHERE n > 0
), bb AS (
  SELECT *,
    CAST(least(CASE WHEN n < 2 THEN 1 WHEN h = 0 THEN floor(sqrt(n)) ELSE ceil((mx - mn) / h) END, 50) AS INTEGER) AS bins,
    CASE WHEN mx = mn THEN mn - 0.5 ELSE mn END AS lo0,
    CASE WHEN mx = mn THEN mn + 0.5 ELSE mx END AS hi0
  FROM b
), w AS (
  SELECT *, (hi0 - lo0) / bins AS width FROM bb
), idx AS (
  SELECT n, bins, lo0, hi0, width, unnest(generate_series(1, bins)) AS bin FROM w
), edges AS (
  SELECT bin, n, bins, lo0 + (bin - 1) * width AS lo,
    CASE WHEN bin = bins THEN hi0 ELSE lo0 + bin * width END AS hi FROM idx
)
SELECT CAST(e.bin AS INTEGER) AS bin, e.lo, e.hi, count(v.y)::BIGINT AS count,
  count(v.y) / (e.n * (e.hi - e.lo)) AS density
FROM edges e LEFT JOIN v ON v.y >= e.lo AND (v.y < e.hi OR (e.bin = e.bins AND v.y <= e.hi))
GROUP BY e.bin, e.lo, e.hi, e.n
