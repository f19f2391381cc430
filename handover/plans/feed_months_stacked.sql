-- Telco and affluence rows of MY and TH for 202101-202103 with their month position.
SELECT 'telco' AS feed, market,
  CAST(CASE period WHEN '202101' THEN 1 WHEN '202102' THEN 2 WHEN '202103' THEN 3 END AS INTEGER) AS month,
  ifa, gender, age_cat, cellular_carriers, connection_type, CAST(NULL AS VARCHAR) AS affluence
FROM telco_profiles
WHERE market IN ('MY', 'TH') AND period IN ('202101', '202102', '202103')
UNION ALL
SELECT 'affluence', market,
  CAST(CASE period WHEN '202101' THEN 1 WHEN '202102' THEN 2 WHEN '202103' THEN 3 END AS INTEGER),
  ifa, NULL, NULL, NULL, NULL, final_affluence
FROM affluence_scores
WHERE market IN ('MY', 'TH') AND period IN ('202101', '202102', '202103')
