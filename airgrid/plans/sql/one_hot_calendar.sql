-- uses: _chain
SELECT site_code, ts,
  CAST(hour(ts) = 0 AS INTEGER) AS hour_0,
  CAST(hour(ts) = 1 AS INTEGER) AS hour_1,
  CAST(hour(ts) = 2 AS INTEGER) AS hour_2,
  CAST(hour(ts) = 3 AS INTEGER) AS hour_3,
  CAST(hour(ts) = 4 AS INTEGER) AS hour_4,
  CAST(hour(ts) = 5 AS INTEGER) AS hour_5,
  CAST(hour(ts) = 6 AS INTEGER) AS hour_6,
  CAST(hour(ts) = 7 AS INTEGER) AS hour_7,
  CAST(hour(ts) = 8 AS INTEGER) AS hour_8,
  CAST(hour(ts) = 9 AS INTEGER) AS hour_9,
  CAST(hour(ts) = 10 AS INTEGER) AS hour_10,
  CAST(hour(ts) = 11 AS INTEGER) AS hour_11,
  CAST(hour(ts) = 12 AS INTEGER) AS hour_12,
  CAST(hour(ts) = 13 AS INTEGER) AS hour_13,
  CAST(hour(ts) = 14 AS INTEGER) AS hour_14,
  CAST(hour(ts) = 15 AS INTEGER) AS hour_15,
  CAST(hour(ts) = 16 AS INTEGER) AS hour_16,
  CAST(hour(ts) = 17 AS INTEGER) AS hour_17,
  CAST(hour(ts) = 18 AS INTEGER) AS hour_18,
  CAST(hour(ts) = 19 AS INTEGER) AS hour_19,
  CAST(hour(ts) = 20 AS INTEGER) AS hour_20,
  CAST(hour(ts) = 21 AS INTEGER) AS hour_21,
  CAST(hour(ts) = 22 AS INTEGER) AS hour_22,
  CAST(hour(ts) = 23 AS INTEGER) AS hour_23,
  CAST(isodow(ts) - 1 = 0 AS INTEGER) AS weekday_0,
  CAST(isodow(ts) - 1 = 1 AS INTEGER) AS weekday_1,
  CAST(isodow(ts) - 1 = 2 AS INTEGER) AS weekday_2,
  CAST(isodow(ts) - 1 = 3 AS INTEGER) AS weekday_3,
  CAST(isodow(ts) - 1 = 4 AS INTEGER) AS weekday_4,
  CAST(isodow(ts) - 1 = 5 AS INTEGER) AS weekday_5,
  CAST(isodow(ts) - 1 = 6 AS INTEGER) AS weekday_6,
  CAST(month(ts) = 1 AS INTEGER) AS month_1,
  CAST(month(ts) = 2 AS INTEGER) AS month_2,
  CAST(month(ts) = 3 AS INTEGER) AS month_3,
  CAST(month(ts) = 4 AS INTEGER) AS month_4,
  CAST(month(ts) = 5 AS INTEGER) AS month_5,
  CAST(month(ts) = 6 AS INTEGER) AS month_6,
  CAST(month(ts) = 7 AS INTEGER) AS month_7,
  CAST(month(ts) = 8 AS INTEGER) AS month_8,
  CAST(month(ts) = 9 AS INTEGER) AS month_9,
  CAST(month(ts) = 10 AS INTEGER) AS month_10,
  CAST(month(ts) = 11 AS INTEGER) AS month_11,
  CAST(month(ts) = 12 AS INTEGER) AS month_12
FROM ds
