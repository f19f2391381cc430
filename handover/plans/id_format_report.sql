-- Advertising IDs by the reason they would miss an exact join, first match wins.
WITH v AS (
  SELECT 'device_switches.old_ifa' AS column_name, old_ifa AS v FROM device_switches
  UNION ALL SELECT 'device_switches.new_ifa', new_ifa FROM device_switches
  UNION ALL SELECT 'telco_profiles.ifa', ifa FROM telco_profiles
  UNION ALL SELECT 'affluence_scores.ifa', ifa FROM affluence_scores
  UNION ALL SELECT 'lifestage_members.ifa', ifa FROM lifestage_members
  UNION ALL SELECT 'home_locations.ifa', ifa FROM home_locations
  UNION ALL SELECT 'households.household_members', unnest(household_members) FROM households
)
SELECT column_name,
  CASE
    WHEN v IS NULL THEN 'null'
    WHEN v = '00000000-0000-0000-0000-000000000000' THEN 'zero'
    WHEN v <> regexp_replace(v, '^\s+|\s+$', '', 'g') THEN 'padded'
    WHEN regexp_matches(v, '[A-Z]') THEN 'upper'
    WHEN NOT regexp_full_match(v, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') THEN 'malformed'
    ELSE 'ok'
  END AS id_class,
  count(*) AS ids
FROM v
GROUP BY ALL
