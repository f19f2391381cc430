-- Each switch row once per distinct connection type of its same-month profiles.
WITH p AS (SELECT DISTINCT market, period, ifa, connection_type FROM telco_profiles)
SELECT s.market, s.period, p.connection_type, s.device_new.platform AS new_platform, count(*) AS switches
FROM device_switches s
LEFT JOIN p ON p.market = s.market AND p.period = s.period AND p.ifa = s.old_ifa
GROUP BY ALL
