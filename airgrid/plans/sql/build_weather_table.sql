-- uses: _chain
SELECT site_code, ts, wind_dir, wind_speed, temperature, pressure, rel_hum FROM weather
