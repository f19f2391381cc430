-- Households whose stated size and member list length disagree or are unknown.
SELECT household_id, household_size, CAST(len(household_members) AS INTEGER) AS members,
  CAST(len(list_distinct(list_filter(household_members, lambda x: x IS NOT NULL))) AS INTEGER) AS distinct_members
FROM households
WHERE household_size IS NULL OR household_members IS NULL OR household_size <> len(household_members)
