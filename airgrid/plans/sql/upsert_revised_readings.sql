-- uses: _chain
, ranked AS (
  SELECT site_code, ts, parameter_name, poc, value, try_strptime(date_of_last_change, '%Y-%m-%d')::DATE AS changed,
    row_number() OVER (PARTITION BY site_code, ts, parameter_name, poc
                       ORDER BY try_strptime(date_of_last_change, '%Y-%m-%d') DESC NULLS LAST, value DESC NULLS LAST) AS r
  FROM valid
)
SELECT site_code, ts, parameter_name, poc, value AS sample_measurement, changed AS date_of_last_change FROM ranked WHERE r = 1
