-- uses: _chain
SELECT 'wind_dir' AS column, count(*) FILTER (WHERE wind_dir IS NULL)::BIGINT AS nulls, count(*)::BIGINT AS rows FROM joined
UNION ALL SELECT 'wind_speed', count(*) FILTER (WHERE wind_speed IS NULL), count(*) FROM joined
UNION ALL SELECT 'temperature', count(*) FILTER (WHERE temperature IS NULL), count(*) FROM joined
UNION ALL SELECT 'pressure', count(*) FILTER (WHERE pressure IS NULL), count(*) FROM joined
UNION ALL SELECT 'rel_hum', count(*) FILTER (WHERE rel_hum IS NULL), count(*) FROM joined
UNION ALL SELECT 'dew_point', count(*) FILTER (WHERE dew_point IS NULL), count(*) FROM joined
