-- uses: _chain
SELECT a.site_code, a.ts, a.value AS y, b.value AS lag FROM ds a
LEFT JOIN ds b ON a.site_code = b.site_code AND b.ts = a.ts - INTERVAL 1 DAY
