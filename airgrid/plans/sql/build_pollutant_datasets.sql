-- uses: _chain
SELECT pollutant, site_code, ts, wind_dir, wind_speed, temperature, pressure, rel_hum, value FROM datasets
