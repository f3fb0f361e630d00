-- uses: _chain
SELECT 'joined' AS step, 1 AS seq, (SELECT count(*) FROM joined)::BIGINT AS rows, 0::BIGINT AS removed
UNION ALL SELECT 'complete', 2, (SELECT count(*) FROM complete), (SELECT count(*) FROM joined) - (SELECT count(*) FROM complete)
UNION ALL SELECT 'excluded', 3, (SELECT count(*) FROM excluded), (SELECT count(*) FROM complete) - (SELECT count(*) FROM excluded)
UNION ALL SELECT 'pressure', 4, (SELECT count(*) FROM excluded WHERE pressure >= 72500),
  (SELECT count(*) FROM excluded) - (SELECT count(*) FROM excluded WHERE pressure >= 72500)
UNION ALL SELECT 'wind', 5, (SELECT count(*) FROM weather),
  (SELECT count(*) FROM excluded WHERE pressure >= 72500) - (SELECT count(*) FROM weather)
