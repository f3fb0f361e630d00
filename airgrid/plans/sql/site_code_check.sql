-- uses: _chain
SELECT site_code, count(*)::BIGINT AS rows, coalesce(regexp_full_match(site_code, '[^_]+_[^_]+_[0-9]+\.0'), false) AS ok
FROM keyed GROUP BY site_code
