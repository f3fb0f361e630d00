-- uses: _features
SELECT site_code, ts,
  CASE WHEN row_number() OVER w > floor(0.9 * count(*) OVER (PARTITION BY site_code)) THEN 'holdout'
       WHEN row_number() OVER w <= floor(0.8 * count(*) OVER (PARTITION BY site_code)) THEN 'train'
       ELSE 'validation' END AS split
FROM features WINDOW w AS (PARTITION BY site_code ORDER BY ts)
