-- One row per member element with the areas of the household's six-character cell.
WITH m AS (
  SELECT household_id, market, home_geohash, household_size, unnest(household_members) AS ifa
  FROM households
)
SELECT m.household_id, m.market, m.home_geohash, m.household_size, m.ifa, g.admin1, g.admin2, g.admin3, g.geo_area
FROM m
LEFT JOIN geohash_areas g ON g.geohash6 = substring(m.home_geohash, 1, 6)
