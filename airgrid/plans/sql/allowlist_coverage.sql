-- uses: _chain
, present AS (SELECT site_code, count(*) AS rows FROM valid GROUP BY site_code),
lst AS (SELECT DISTINCT site_code FROM site_allowlist)
SELECT coalesce(l.site_code, p.site_code) AS site_code, l.site_code IS NOT NULL AS listed, coalesce(p.rows, 0)::BIGINT AS rows,
  CASE WHEN l.site_code IS NOT NULL AND coalesce(p.rows, 0) > 0 THEN 'kept' WHEN l.site_code IS NOT NULL THEN 'unused' ELSE 'dropped' END AS status
FROM lst l FULL OUTER JOIN present p ON l.site_code = p.site_code
