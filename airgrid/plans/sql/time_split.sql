-- uses: _features
SELECT site_code, ts, row_number() OVER w AS seq,
  CASE WHEN row_number() OVER w <= floor(0.8 * count(*) OVER (PARTITION BY site_code)) THEN 'train' ELSE 'test' END AS split
FROM features WINDOW w AS (PARTITION BY site_code ORDER BY ts)
