-- One telco row per market, period and ID: latest updated_at (nulls lose), then the
-- smallest gender, age band, connection type and active days, nulls last.
SELECT market, period, ifa, gender, age_cat, cellular_carriers, connection_type, active_days, updated_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY market, period, ifa
    ORDER BY updated_at DESC NULLS LAST, gender ASC NULLS LAST, age_cat ASC NULLS LAST,
      connection_type ASC NULLS LAST, active_days ASC NULLS LAST) AS rn
  FROM telco_profiles
)
WHERE rn = 1
