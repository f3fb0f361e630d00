-- uses: _chain
, v AS (SELECT hour(ts) AS g, value AS y FROM clip),
st AS (
  SELECT g, count(*) AS n, stddev_samp(y) AS s, min(y) AS mn, max(y) AS mx FROM v
  GROUP BY g HAVING count(*) >= 2 AND stddev_samp(y) > 0
), b AS (
  SELECT *, s * pow(n, -0.2) AS bw FROM st
), grid AS (
  SELECT g, n, bw, mn - 2 * bw AS x0, mx + 2 * bw AS x1, unnest(generate_series(0, 99)) AS k FROM b
), pts AS (
  SELECT g, n, bw, k, x0 + k * (x1 - x0) / 99 AS x FROM grid
)
SELECT CAST(p.g AS INTEGER) AS hour, CAST(p.k AS INTEGER) AS k, p.x,
  sum(exp(-0.5 * ((p.x - v.y) / p.bw) * ((p.x - v.y) / p.bw))) / sqrt(2 * pi()) / (p.n * p.bw) AS density,
  p.n::BIGINT AS n, p.bw
FROM pts p JOIN v ON v.g = p.g
GROUP BY p.g, p.k, p.x, p.n, p.bw
