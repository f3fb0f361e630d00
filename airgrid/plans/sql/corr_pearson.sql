-- uses: _chain
, pairs AS (
  SELECT a.c AS a, b.c AS b FROM (VALUES ('wind_dir'), ('wind_speed'), ('temperature'), ('pressure'), ('rel_hum'), ('value')) a(c),
       (VALUES ('wind_dir'), ('wind_speed'), ('temperature'), ('pressure'), ('rel_hum'), ('value')) b(c)
), long AS (
  UNPIVOT (SELECT row_number() OVER () AS rid, wind_dir, wind_speed, temperature, pressure, rel_hum, value FROM clip)
  ON wind_dir, wind_speed, temperature, pressure, rel_hum, value INTO NAME c VALUE v
), xy AS (
  SELECT x.c AS a, y.c AS b, x.v AS xv, y.v AS yv FROM long x JOIN long y ON y.rid = x.rid
)
SELECT p.a, p.b, count(xy.xv)::BIGINT AS n,
  CASE WHEN count(xy.xv) < 2 OR stddev_samp(xy.xv) = 0 OR stddev_samp(xy.yv) = 0 THEN NULL
       WHEN p.a = p.b THEN 1.0 ELSE covar_samp(xy.xv, xy.yv) / (stddev_samp(xy.xv) * stddev_samp(xy.yv)) END AS r
FROM pairs p LEFT JOIN xy ON xy.a = p.a AND xy.b = p.b GROUP BY p.a, p.b
