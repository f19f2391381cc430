-- Life-stage rows of each market's period list with label and month position.
SELECT market,
  CAST(CASE WHEN market = 'MY' THEN CASE period WHEN '202101' THEN 1 WHEN '202102' THEN 2 WHEN '202103' THEN 3 END
            ELSE CASE period WHEN '202011' THEN 1 WHEN '202012' THEN 2 WHEN '202101' THEN 3 END END AS INTEGER) AS month,
  period, segment AS life_stage, ifa
FROM lifestage_members
WHERE (market = 'MY' AND period IN ('202101', '202102', '202103'))
   OR (market = 'TH' AND period IN ('202011', '202012', '202101'))
