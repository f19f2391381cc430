-- Switch rows once per distinct segment of the same market and month position
-- (MY lists 202101-202103, TH lists 202011, 202012, 202101).
WITH s AS (
  SELECT market, old_ifa, device_new.device_vendor AS new_vendor,
    CASE period WHEN '202101' THEN 1 WHEN '202102' THEN 2 WHEN '202103' THEN 3 END AS month
  FROM device_switches
),
l AS (
  SELECT DISTINCT market, ifa, segment,
    CASE WHEN market = 'MY' THEN CASE period WHEN '202101' THEN 1 WHEN '202102' THEN 2 WHEN '202103' THEN 3 END
         WHEN market = 'TH' THEN CASE period WHEN '202011' THEN 1 WHEN '202012' THEN 2 WHEN '202101' THEN 3 END
    END AS month
  FROM lifestage_members
)
SELECT s.market, s.month, l.segment AS life_stage, s.new_vendor, count(*) AS switches
FROM s
LEFT JOIN l ON l.market = s.market AND l.month = s.month AND l.ifa = s.old_ifa
GROUP BY ALL
