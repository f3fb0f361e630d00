-- uses: _chain
, flagged AS (
  SELECT hourly_readings.*,
    CASE WHEN NOT coalesce(regexp_full_match(time_local, '([01][0-9]|2[0-3]):[0-5][0-9]') AND k.ts IS NOT NULL, false) THEN 'bad_date'
         WHEN state_name IS NULL OR county_name IS NULL OR site_num IS NULL THEN 'no_site'
         WHEN parameter_name IS NULL OR parameter_name NOT IN ('Wind Direction - Resultant', 'Wind Speed - Resultant',
              'Outdoor Temperature', 'Barometric pressure', 'Relative Humidity ', 'Dew Point', 'PM2.5 - Local Conditions',
              'Ozone', 'Nitrogen dioxide (NO2)', 'Carbon monoxide', 'Sulfur dioxide', 'PM10 Total 0-10um STP',
              'Acceptable PM2.5 AQI & Speciation Mass', 'Sulfate PM2.5 LC', 'Total Nitrate PM2.5 LC') THEN 'unknown_parameter'
         WHEN sample_measurement IS NULL OR isnan(sample_measurement) THEN 'no_value' END AS reason
  FROM hourly_readings, LATERAL (SELECT
    CASE WHEN (regexp_full_match(date_local, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR regexp_full_match(date_local, '[0-9]{4}/[0-9]{2}/[0-9]{2}'))
              AND regexp_full_match(time_local, '[0-9]{2}:[0-9]{2}')
         THEN try_strptime(replace(date_local, '/', '-') || ' ' || time_local, '%Y-%m-%d %H:%M') END AS ts) k
)
SELECT * FROM flagged WHERE reason IS NOT NULL
