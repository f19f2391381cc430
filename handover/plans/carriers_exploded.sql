-- One row per carrier element of each telco row; null and empty lists give none.
SELECT market, period, ifa, unnest(cellular_carriers) AS carrier
FROM telco_profiles
