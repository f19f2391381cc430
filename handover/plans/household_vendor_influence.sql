-- Every adoption against every vendor of its market, exposure looked up member by member.
WITH members AS (
  SELECT DISTINCT market, household_id, member
  FROM (SELECT market, household_id, unnest(household_members) AS member FROM households)
), adoptions AS (
  SELECT DISTINCT m.market, m.household_id, m.member, s.period, s.device_new.device_vendor AS vendor
  FROM members m JOIN device_switches s ON s.old_ifa = m.member WHERE s.device_new.device_vendor IS NOT NULL
), vendors AS (SELECT DISTINCT market, vendor FROM adoptions
), judged AS (
  SELECT a.market, v.vendor, a.vendor = v.vendor AS same, EXISTS (
    SELECT 1 FROM adoptions e WHERE e.market = a.market AND e.household_id = a.household_id
      AND e.member <> a.member AND e.vendor = v.vendor AND e.period < a.period) AS exposed
  FROM adoptions a JOIN vendors v ON v.market = a.market
)
SELECT market, vendor, count(*) FILTER (exposed) AS exposed, count(*) FILTER (exposed AND same) AS exposed_same,
  count(*) FILTER (NOT exposed) AS others, count(*) FILTER (NOT exposed AND same) AS others_same,
  count(*) FILTER (exposed AND same) / nullif(count(*) FILTER (exposed), 0) AS exposed_share,
  count(*) FILTER (NOT exposed AND same) / nullif(count(*) FILTER (NOT exposed), 0) AS others_share
FROM judged GROUP BY market, vendor
