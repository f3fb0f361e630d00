-- uses: _chain
SELECT r.site_code, r.year, r.month, count(c.ts)::BIGINT AS rows
FROM (SELECT DISTINCT site_code, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month FROM exclusion_rules) r
LEFT JOIN complete c ON c.site_code = r.site_code AND year(c.ts) = r.year AND month(c.ts) = r.month
GROUP BY r.site_code, r.year, r.month
