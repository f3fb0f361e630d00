WITH pairs AS (
  SELECT DISTINCT * FROM stored_predictions WHERE predicted IS NOT NULL AND split = 'holdout'
), scores AS (
  SELECT model, pollutant, site_code,
    avg(abs(actual - predicted)) AS mae,
    median(abs(actual - predicted)) AS mdae,
    CASE WHEN var_pop(actual) = 0
         THEN CASE WHEN avg((actual - predicted) * (actual - predicted)) = 0 THEN 1.0 ELSE 0.0 END
         ELSE 1 - avg((actual - predicted) * (actual - predicted)) / var_pop(actual) END AS r2
  FROM pairs GROUP BY model, pollutant, site_code
), long AS (
  UNPIVOT scores ON mae, mdae, r2 INTO NAME metric VALUE value
), q AS (
  SELECT model, pollutant, metric, count(*)::BIGINT AS n,
    quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
  FROM long WHERE value IS NOT NULL GROUP BY ALL
), w AS (
  SELECT l.model, l.pollutant, l.metric,
    min(CASE WHEN l.value >= q.q1 - 1.5 * (q.q3 - q.q1) AND l.value <= q.q3 + 1.5 * (q.q3 - q.q1) THEN l.value END) AS whisker_lo,
    max(CASE WHEN l.value >= q.q1 - 1.5 * (q.q3 - q.q1) AND l.value <= q.q3 + 1.5 * (q.q3 - q.q1) THEN l.value END) AS whisker_hi
  FROM long l JOIN q USING (model, pollutant, metric) WHERE l.value IS NOT NULL GROUP BY ALL
)
SELECT q.model, q.pollutant, q.metric, q.n, q.q1, q.median, q.q3, w.whisker_lo, w.whisker_hi,
  (SELECT count(*) FROM long l WHERE l.model = q.model AND l.pollutant = q.pollutant AND l.metric = q.metric
     AND l.value IS NOT NULL AND (l.value < w.whisker_lo OR l.value > w.whisker_hi))::BIGINT AS outliers
FROM q JOIN w USING (model, pollutant, metric)
