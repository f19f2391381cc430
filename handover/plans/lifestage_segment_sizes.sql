-- Distinct devices and rows per market, period and segment.
SELECT market, period, segment, count(DISTINCT ifa) AS devices, count(*) AS rows
FROM lifestage_members
GROUP BY ALL
