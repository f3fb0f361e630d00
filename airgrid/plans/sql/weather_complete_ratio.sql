-- uses: _chain
SELECT count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE wind_dir IS NOT NULL AND wind_speed IS NOT NULL AND temperature IS NOT NULL AND pressure IS NOT NULL AND rel_hum IS NOT NULL)::BIGINT AS complete,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE wind_dir IS NOT NULL AND wind_speed IS NOT NULL AND temperature IS NOT NULL AND pressure IS NOT NULL AND rel_hum IS NOT NULL) / count(*) END AS ratio
FROM joined
