-- Share of switch rows whose old ID is found in each enrichment feed of the market:
-- telco and affluence by equal period, life stage by list position, home by ID only.
WITH s AS (
  SELECT market, period, old_ifa,
    CASE period WHEN '202101' THEN 1 WHEN '202102' THEN 2 WHEN '202103' THEN 3 END AS month
  FROM device_switches WHERE market IN ('MY', 'TH')
),
l AS (
  SELECT DISTINCT market, ifa,
    CASE WHEN market = 'MY' THEN CASE period WHEN '202101' THEN 1 WHEN '202102' THEN 2 WHEN '202103' THEN 3 END
         WHEN market = 'TH' THEN CASE period WHEN '202011' THEN 1 WHEN '202012' THEN 2 WHEN '202101' THEN 3 END
    END AS month
  FROM lifestage_members
),
flags AS (
  SELECT s.market, s.period,
    EXISTS (SELECT 1 FROM telco_profiles t WHERE t.market = s.market AND t.period = s.period AND t.ifa = s.old_ifa) AS telco,
    EXISTS (SELECT 1 FROM affluence_scores a WHERE a.market = s.market AND a.period = s.period AND a.ifa = s.old_ifa) AS affluence,
    EXISTS (SELECT 1 FROM l WHERE l.market = s.market AND l.month = s.month AND l.ifa = s.old_ifa) AS lifestage,
    EXISTS (SELECT 1 FROM home_locations h WHERE h.market = s.market AND h.ifa = s.old_ifa) AS home
  FROM s
),
long AS (
  SELECT market, period, 'telco' AS feed, telco AS hit FROM flags
  UNION ALL SELECT market, period, 'affluence', affluence FROM flags WHERE market = 'MY'
  UNION ALL SELECT market, period, 'lifestage', lifestage FROM flags
  UNION ALL SELECT market, period, 'home', home FROM flags
)
SELECT market, period, feed, count(*) AS switch_rows, count(*) FILTER (WHERE hit) AS matched,
  count(*) FILTER (WHERE hit) / count(*) AS match_rate
FROM long
GROUP BY ALL
