-- uses: _chain
SELECT file_group, count(DISTINCT site_code)::BIGINT AS sites, count(DISTINCT year)::BIGINT AS years,
  count(DISTINCT (site_code, year))::BIGINT AS site_years FROM ingested GROUP BY file_group
