-- Switch rows once per distinct six-character home cell of the old ID in its market.
WITH h AS (SELECT DISTINCT market, ifa, substring(home_geohash, 1, 6) AS home_geohash6 FROM home_locations)
SELECT s.market, h.home_geohash6, count(*) AS switches
FROM device_switches s
LEFT JOIN h ON h.market = s.market AND h.ifa = s.old_ifa
GROUP BY ALL
