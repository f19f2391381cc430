-- Households, member elements and stated sizes per market and cell area.
SELECT h.market, g.admin1, g.admin2, count(*) AS households,
  sum(coalesce(len(h.household_members), 0)) AS members, sum(h.household_size) AS stated
FROM households h
LEFT JOIN geohash_areas g ON g.geohash6 = substring(h.home_geohash, 1, 6)
GROUP BY ALL
