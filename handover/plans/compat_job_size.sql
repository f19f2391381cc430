-- Per market: totals of the legacy-layout quarter jobs' per-ID row forecast and the
-- old ID with the most output rows (ties: smallest ID).
WITH f AS (
WITH k AS (
  SELECT 'MY' AS market, g.old_ifa, g.switch_rows, g.P, t.n AS T, t.c AS C, a.n AS A, l.n AS L, h.n AS H
  FROM (
    SELECT s.old_ifa, count(*) AS switch_rows,
      CASE WHEN s.old_ifa IS NULL THEN sum(coalesce(b.n, 1)) ELSE count(*) * sum(coalesce(b.n, 1)) END AS P
    FROM (SELECT * FROM device_switches WHERE market = 'MY' AND period IN ('202101', '202102', '202103')) s
    LEFT JOIN (SELECT new_ifa, count(*) AS n FROM device_switches WHERE market = 'MY' AND period IN ('202101', '202102', '202103')
               AND new_ifa IS NOT NULL GROUP BY new_ifa) b ON b.new_ifa = s.new_ifa
    GROUP BY s.old_ifa
  ) g
  LEFT JOIN (SELECT ifa, count(*) AS n, sum(coalesce(len(cellular_carriers), 0)) AS c FROM telco_profiles
             WHERE market = 'MY' AND period IN ('202101', '202102', '202103') GROUP BY ifa) t ON t.ifa = g.old_ifa
  LEFT JOIN (SELECT ifa, count(*) AS n FROM affluence_scores WHERE market = 'MY' AND period IN ('202101', '202102', '202103') GROUP BY ifa) a ON a.ifa = g.old_ifa
  LEFT JOIN (SELECT ifa, count(*) AS n FROM lifestage_members WHERE market = 'MY' AND period IN ('202101', '202102', '202103') GROUP BY ifa) l
    ON l.ifa = g.old_ifa
  LEFT JOIN (SELECT ifa, count(*) AS n FROM home_locations WHERE market = 'MY' GROUP BY ifa) h ON h.ifa = g.old_ifa
  UNION ALL
  SELECT 'TH' AS market, g.old_ifa, g.switch_rows, g.P, t.n AS T, t.c AS C, a.n AS A, l.n AS L, h.n AS H
  FROM (
    SELECT s.old_ifa, count(*) AS switch_rows,
      CASE WHEN s.old_ifa IS NULL THEN sum(coalesce(b.n, 1)) ELSE count(*) * sum(coalesce(b.n, 1)) END AS P
    FROM (SELECT * FROM device_switches WHERE market = 'TH' AND period IN ('202101', '202102', '202103')) s
    LEFT JOIN (SELECT new_ifa, count(*) AS n FROM device_switches WHERE market = 'TH' AND period IN ('202101', '202102', '202103')
               AND new_ifa IS NOT NULL GROUP BY new_ifa) b ON b.new_ifa = s.new_ifa
    GROUP BY s.old_ifa
  ) g
  LEFT JOIN (SELECT ifa, count(*) AS n, sum(coalesce(len(cellular_carriers), 0)) AS c FROM telco_profiles
             WHERE market = 'TH' AND period IN ('202101', '202102', '202103') GROUP BY ifa) t ON t.ifa = g.old_ifa
  LEFT JOIN (SELECT NULL::VARCHAR AS ifa, 0 AS n WHERE false) a ON a.ifa = g.old_ifa
  LEFT JOIN (SELECT ifa, count(*) AS n FROM lifestage_members WHERE market = 'TH' AND period IN ('202011', '202012', '202101') GROUP BY ifa) l
    ON l.ifa = g.old_ifa
  LEFT JOIN (SELECT ifa, count(*) AS n FROM home_locations WHERE market = 'TH' GROUP BY ifa) h ON h.ifa = g.old_ifa
),
w AS (
  SELECT market, old_ifa, switch_rows, greatest(coalesce(T, 0), 1) AS T, coalesce(C, 0) AS C,
    P * greatest(coalesce(A, 0), 1) * greatest(coalesce(L, 0), 1) * greatest(coalesce(H, 0), 1) AS W
  FROM k
)
SELECT market, old_ifa, switch_rows, CAST(W * T AS BIGINT) AS pre_carrier_rows,
  CAST(W * T * greatest(1, W * C) AS BIGINT) AS output_rows
FROM w
)
SELECT market, sum(switch_rows) AS switch_rows, sum(pre_carrier_rows) AS pre_carrier_rows,
  sum(output_rows) AS output_rows, max(output_rows) FILTER (WHERE old_ifa IS NOT NULL) AS max_id_output_rows,
  arg_min(old_ifa, (-output_rows, old_ifa)) FILTER (WHERE old_ifa IS NOT NULL) AS hottest_old_ifa
FROM f
GROUP BY market
