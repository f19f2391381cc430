-- Switches and distinct leavers for every subset of the filters, as grouping sets.
WITH telco AS (
  SELECT market, period, ifa, gender, age_cat FROM telco_profiles
  QUALIFY row_number() OVER (PARTITION BY market, period, ifa
    ORDER BY updated_at DESC NULLS LAST, gender NULLS LAST, age_cat NULLS LAST,
      connection_type NULLS LAST, active_days NULLS LAST) = 1
), affluence AS (
  SELECT market, period, ifa, final_affluence AS affluence FROM affluence_scores WHERE market = 'MY'
  QUALIFY row_number() OVER (PARTITION BY market, period, ifa
    ORDER BY affluence_score DESC NULLS LAST, final_affluence NULLS LAST) = 1
), facts AS (
  SELECT s.market, list_position(['202101', '202102', '202103'], s.period)::INTEGER AS month,
    s.device_old.device_vendor AS old_vendor, s.device_new.device_vendor AS new_vendor, t.gender, t.age_cat, a.affluence,
    nullif(s.old_ifa, '00000000-0000-0000-0000-000000000000') AS leaver
  FROM (SELECT DISTINCT * FROM device_switches) s
  LEFT JOIN telco t ON t.market = s.market AND t.period = s.period AND t.ifa = s.old_ifa
  LEFT JOIN affluence a ON a.market = s.market AND a.period = s.period AND a.ifa = s.old_ifa
)
SELECT market,
  concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(old_vendor) = 0 THEN 'old_vendor' END,
    CASE WHEN grouping(new_vendor) = 0 THEN 'new_vendor' END, CASE WHEN grouping(gender) = 0 THEN 'gender' END,
    CASE WHEN grouping(age_cat) = 0 THEN 'age_cat' END, CASE WHEN grouping(affluence) = 0 THEN 'affluence' END) AS level,
  month, old_vendor, new_vendor, gender, age_cat, affluence, count(*) AS switches, count(DISTINCT leaver) AS leavers
FROM facts
GROUP BY market, CUBE (month, old_vendor, new_vendor, gender, age_cat, affluence)
