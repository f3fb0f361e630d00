-- uses: _chain
, ranked AS (
  SELECT site_code, CAST(row_number() OVER (ORDER BY count(*) DESC, site_code) AS INTEGER) AS site_rank FROM ds GROUP BY site_code
)
SELECT d.site_code, d.ts, r.site_rank, d.wind_dir, d.wind_speed, d.temperature, d.pressure, d.rel_hum, d.value
FROM ds d JOIN ranked r ON d.site_code = r.site_code WHERE r.site_rank <= 4
