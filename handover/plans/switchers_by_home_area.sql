-- Switch rows once per distinct home (admin1, admin2) of the old ID in its market.
WITH h AS (
  SELECT DISTINCT market, ifa,
    CASE market WHEN 'MY' THEN home_state WHEN 'TH' THEN home_province END AS admin1,
    home_district AS admin2
  FROM home_locations
)
SELECT s.market, h.admin1, h.admin2, count(*) AS switches, count(DISTINCT s.old_ifa) AS switchers
FROM device_switches s
LEFT JOIN h ON h.market = s.market AND h.ifa = s.old_ifa
GROUP BY ALL
