-- Cells with ten leavers or more, then pools of the rest by district, state and market.
WITH leavers AS (
  SELECT DISTINCT market, old_ifa AS ifa FROM device_switches WHERE old_ifa <> '00000000-0000-0000-0000-000000000000'
), homes AS (
  SELECT market, ifa, home_geohash FROM home_locations
  QUALIFY row_number() OVER (PARTITION BY market, ifa
    ORDER BY home_total_days DESC NULLS LAST, home_total_hour DESC NULLS LAST, home_geohash NULLS LAST) = 1
), placed AS (
  SELECT l.market, g.admin1, g.admin2, g.geohash6 AS cell FROM leavers l
  LEFT JOIN homes h ON h.market = l.market AND h.ifa = l.ifa
  LEFT JOIN geohash_areas g ON g.geohash6 = substr(h.home_geohash, 1, 6)
), by_cell AS (
  SELECT market, admin1, admin2, cell, count(*) AS n FROM placed GROUP BY ALL
), cells AS (SELECT * FROM by_cell WHERE cell IS NOT NULL AND n >= 10
), rest2 AS (SELECT market, admin1, admin2, sum(n) AS n FROM by_cell WHERE cell IS NOT NULL AND n < 10 GROUP BY ALL
), rest1 AS (SELECT market, admin1, sum(n) AS n FROM rest2 WHERE n < 10 GROUP BY ALL
), rest0 AS (
  SELECT market, sum(n) AS n FROM (
    SELECT market, n FROM rest1 WHERE n < 10 UNION ALL SELECT market, n FROM by_cell WHERE cell IS NULL
  ) GROUP BY ALL
)
SELECT market, 'cell' AS level, admin1, admin2, cell AS home_geohash6, n AS leavers FROM cells
UNION ALL SELECT market, 'admin2', admin1, admin2, NULL, n::BIGINT FROM rest2 WHERE n >= 10
UNION ALL SELECT market, 'admin1', admin1, NULL, NULL, n::BIGINT FROM rest1 WHERE n >= 10
UNION ALL SELECT market, 'market', NULL, NULL, NULL, n::BIGINT FROM rest0 WHERE n >= 10
