-- uses: _chain
, lv AS (
  SELECT 'hour' AS dim, CAST(hour(ts) AS INTEGER) AS level, value FROM clip
  UNION ALL SELECT 'month', CAST(month(ts) AS INTEGER), value FROM clip
), q AS (
  SELECT dim, level, count(*)::BIGINT AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3
  FROM lv GROUP BY dim, level
), w AS (
  SELECT l.dim, l.level,
    min(CASE WHEN l.value >= q.q1 - 1.5 * (q.q3 - q.q1) AND l.value <= q.q3 + 1.5 * (q.q3 - q.q1) THEN l.value END) AS whisker_lo,
    max(CASE WHEN l.value >= q.q1 - 1.5 * (q.q3 - q.q1) AND l.value <= q.q3 + 1.5 * (q.q3 - q.q1) THEN l.value END) AS whisker_hi
  FROM lv l JOIN q USING (dim, level) GROUP BY l.dim, l.level
)
SELECT q.dim, q.level, q.n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr, w.whisker_lo, w.whisker_hi,
  (SELECT count(*) FROM lv l WHERE l.dim = q.dim AND l.level = q.level AND (l.value < w.whisker_lo OR l.value > w.whisker_hi))::BIGINT AS outliers
FROM q JOIN w USING (dim, level)
