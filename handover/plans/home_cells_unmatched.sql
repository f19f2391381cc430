-- Home cells (null when missing or shorter than six characters) absent from the lookup.
WITH c AS (
  SELECT market, CASE WHEN length(home_geohash) >= 6 THEN substring(home_geohash, 1, 6) END AS home_cell
  FROM home_locations
)
SELECT market, home_cell, count(*) AS home_rows
FROM c
WHERE home_cell IS NULL OR home_cell NOT IN (SELECT geohash6 FROM geohash_areas)
GROUP BY ALL
