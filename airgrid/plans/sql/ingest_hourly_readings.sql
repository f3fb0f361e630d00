-- uses: _chain
SELECT file_group, year, site_code, ts, wind_dir, wind_speed, temperature, pressure, rel_hum, dew_point, pm25, ozone, no2, co, so2, pm10, pm25_nonref, sulfate, nitrate FROM ingested
