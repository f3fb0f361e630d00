-- uses: _chain
SELECT pollutant, site_code, CAST(first_year AS INTEGER) AS first_year, CAST(last_year AS INTEGER) AS last_year,
  CAST(years AS INTEGER) AS years, rows::BIGINT AS rows FROM best_run
