-- One home per market and ID: most days, most hours, smallest geohash, nulls last.
SELECT market, ifa, home_geohash, home_total_days, home_total_hour, admin1, admin2, admin3
FROM (
  SELECT market, ifa, home_geohash, home_total_days, home_total_hour,
    CASE market WHEN 'MY' THEN home_state WHEN 'TH' THEN home_province END AS admin1,
    CASE market WHEN 'MY' THEN home_district WHEN 'TH' THEN home_district END AS admin2,
    CASE market WHEN 'MY' THEN home_parlimen WHEN 'TH' THEN home_sub_district END AS admin3,
    row_number() OVER (PARTITION BY market, ifa
      ORDER BY home_total_days DESC NULLS LAST, home_total_hour DESC NULLS LAST, home_geohash ASC NULLS LAST) AS rn
  FROM home_locations
)
WHERE rn = 1
