-- uses: _chain
SELECT file_group, site_code, count(DISTINCT year)::BIGINT AS years FROM ingested
GROUP BY file_group, site_code HAVING count(DISTINCT year) >= 4
