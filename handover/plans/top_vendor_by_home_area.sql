-- The most adopted non-null new vendor per market and home state/province, ties kept.
WITH h AS (
  SELECT DISTINCT market, ifa, CASE market WHEN 'MY' THEN home_state WHEN 'TH' THEN home_province END AS admin1
  FROM home_locations
),
v AS (
  SELECT s.market, h.admin1, s.device_new.device_vendor AS new_vendor, count(*) AS switches
  FROM device_switches s
  JOIN h ON h.market = s.market AND h.ifa = s.old_ifa
  WHERE h.admin1 IS NOT NULL
  GROUP BY ALL
),
r AS (
  SELECT *, sum(switches) OVER (PARTITION BY market, admin1) AS area_rows,
    max(switches) FILTER (WHERE new_vendor IS NOT NULL) OVER (PARTITION BY market, admin1) AS best
  FROM v
)
SELECT market, admin1, new_vendor, switches, switches / area_rows AS share
FROM r
WHERE new_vendor IS NOT NULL AND switches = best
