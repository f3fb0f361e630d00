-- uses: _chain
SELECT file_group, year, site_code, count(DISTINCT ts)::BIGINT AS hours, count(DISTINCT ts) > 7888 AS kept
FROM listed GROUP BY file_group, year, site_code
