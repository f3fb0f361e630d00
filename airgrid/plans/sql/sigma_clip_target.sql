-- uses: _chain
SELECT d.* FROM ds d JOIN (
  SELECT site_code, avg(value) + 10 * stddev_samp(value) AS lim FROM ds GROUP BY site_code
) s ON d.site_code = s.site_code WHERE d.value < s.lim
