-- Every home row as ID, six-character cell and the market's three area columns.
SELECT market, ifa, substring(home_geohash, 1, 6) AS home_geohash6,
  CASE market WHEN 'MY' THEN home_state WHEN 'TH' THEN home_province END AS admin1,
  CASE market WHEN 'MY' THEN home_district WHEN 'TH' THEN home_district END AS admin2,
  CASE market WHEN 'MY' THEN home_parlimen WHEN 'TH' THEN home_sub_district END AS admin3
FROM home_locations
