-- rows, nulls and distinct non-null values of every column and struct field.
SELECT 'device_switches' AS table_name, 'market' AS column_name, count(*) AS rows, count(*) - count("market") AS nulls, count(DISTINCT "market") AS distinct_values FROM device_switches
UNION ALL
SELECT 'device_switches' AS table_name, 'period' AS column_name, count(*) AS rows, count(*) - count("period") AS nulls, count(DISTINCT "period") AS distinct_values FROM device_switches
UNION ALL
SELECT 'device_switches' AS table_name, 'old_ifa' AS column_name, count(*) AS rows, count(*) - count("old_ifa") AS nulls, count(DISTINCT "old_ifa") AS distinct_values FROM device_switches
UNION ALL
SELECT 'device_switches' AS table_name, 'new_ifa' AS column_name, count(*) AS rows, count(*) - count("new_ifa") AS nulls, count(DISTINCT "new_ifa") AS distinct_values FROM device_switches
UNION ALL
SELECT 'device_switches' AS table_name, 'device_new' AS column_name, count(*) AS rows, count(*) - count("device_new") AS nulls, count(DISTINCT "device_new") AS distinct_values FROM device_switches
UNION ALL
SELECT 'device_switches' AS table_name, 'device_new.device_vendor' AS column_name, count(*) AS rows, count(*) - count("device_new"."device_vendor") AS nulls, count(DISTINCT "device_new"."device_vendor") AS distinct_values FROM device_switches
UNION ALL
SELECT 'device_switches' AS table_name, 'device_new.device_name' AS column_name, count(*) AS rows, count(*) - count("device_new"."device_name") AS nulls, count(DISTINCT "device_new"."device_name") AS distinct_values FROM device_switches
UNION ALL
SELECT 'device_switches' AS table_name, 'device_new.device_manufacturer' AS column_name, count(*) AS rows, count(*) - count("device_new"."device_manufacturer") AS nulls, count(DISTINCT "device_new"."device_manufacturer") AS distinct_values FROM device_switches
UNION ALL
SELECT 'device_switches' AS table_name, 'device_new.device_model' AS column_name, count(*) AS rows, count(*) - count("device_new"."device_model") AS nulls, count(DISTINCT "device_new"."device_model") AS distinct_values FROM device_switches
UNION ALL
SELECT 'device_switches' AS table_name, 'device_new.device_year_of_release' AS column_name, count(*) AS rows, count(*) - count("device_new"."device_year_of_release") AS nulls, count(DISTINCT "device_new"."device_year_of_release") AS distinct_values FROM device_switches
UNION ALL
SELECT 'device_switches' AS table_name, 'device_new.platform' AS column_name, count(*) AS rows, count(*) - count("device_new"."platform") AS nulls, count(DISTINCT "device_new"."platform") AS distinct_values FROM device_switches
UNION ALL
SELECT 'device_switches' AS table_name, 'device_new.major_os' AS column_name, count(*) AS rows, count(*) - count("device_new"."major_os") AS nulls, count(DISTINCT "device_new"."major_os") AS distinct_values FROM device_switches
UNION ALL
SELECT 'device_switches' AS table_name, 'device_new.device_category' AS column_name, count(*) AS rows, count(*) - count("device_new"."device_category") AS nulls, count(DISTINCT "device_new"."device_category") AS distinct_values FROM device_switches
UNION ALL
SELECT 'device_switches' AS table_name, 'device_new.price' AS column_name, count(*) AS rows, count(*) - count("device_new"."price") AS nulls, count(DISTINCT "device_new"."price") AS distinct_values FROM device_switches
UNION ALL
SELECT 'device_switches' AS table_name, 'device_new.pricegrade' AS column_name, count(*) AS rows, count(*) - count("device_new"."pricegrade") AS nulls, count(DISTINCT "device_new"."pricegrade") AS distinct_values FROM device_switches
UNION ALL
SELECT 'device_switches' AS table_name, 'device_old' AS column_name, count(*) AS rows, count(*) - count("device_old") AS nulls, count(DISTINCT "device_old") AS distinct_values FROM device_switches
UNION ALL
SELECT 'device_switches' AS table_name, 'device_old.device_vendor' AS column_name, count(*) AS rows, count(*) - count("device_old"."device_vendor") AS nulls, count(DISTINCT "device_old"."device_vendor") AS distinct_values FROM device_switches
UNION ALL
SELECT 'device_switches' AS table_name, 'device_old.device_name' AS column_name, count(*) AS rows, count(*) - count("device_old"."device_name") AS nulls, count(DISTINCT "device_old"."device_name") AS distinct_values FROM device_switches
UNION ALL
SELECT 'device_switches' AS table_name, 'device_old.device_manufacturer' AS column_name, count(*) AS rows, count(*) - count("device_old"."device_manufacturer") AS nulls, count(DISTINCT "device_old"."device_manufacturer") AS distinct_values FROM device_switches
UNION ALL
SELECT 'device_switches' AS table_name, 'device_old.device_model' AS column_name, count(*) AS rows, count(*) - count("device_old"."device_model") AS nulls, count(DISTINCT "device_old"."device_model") AS distinct_values FROM device_switches
UNION ALL
SELECT 'device_switches' AS table_name, 'device_old.device_year_of_release' AS column_name, count(*) AS rows, count(*) - count("device_old"."device_year_of_release") AS nulls, count(DISTINCT "device_old"."device_year_of_release") AS distinct_values FROM device_switches
UNION ALL
SELECT 'device_switches' AS table_name, 'device_old.platform' AS column_name, count(*) AS rows, count(*) - count("device_old"."platform") AS nulls, count(DISTINCT "device_old"."platform") AS distinct_values FROM device_switches
UNION ALL
SELECT 'device_switches' AS table_name, 'device_old.major_os' AS column_name, count(*) AS rows, count(*) - count("device_old"."major_os") AS nulls, count(DISTINCT "device_old"."major_os") AS distinct_values FROM device_switches
UNION ALL
SELECT 'device_switches' AS table_name, 'device_old.device_category' AS column_name, count(*) AS rows, count(*) - count("device_old"."device_category") AS nulls, count(DISTINCT "device_old"."device_category") AS distinct_values FROM device_switches
UNION ALL
SELECT 'device_switches' AS table_name, 'device_old.price' AS column_name, count(*) AS rows, count(*) - count("device_old"."price") AS nulls, count(DISTINCT "device_old"."price") AS distinct_values FROM device_switches
UNION ALL
SELECT 'device_switches' AS table_name, 'device_old.pricegrade' AS column_name, count(*) AS rows, count(*) - count("device_old"."pricegrade") AS nulls, count(DISTINCT "device_old"."pricegrade") AS distinct_values FROM device_switches
UNION ALL
SELECT 'device_switches' AS table_name, 'ingested_at' AS column_name, count(*) AS rows, count(*) - count("ingested_at") AS nulls, count(DISTINCT "ingested_at") AS distinct_values FROM device_switches
UNION ALL
SELECT 'telco_profiles' AS table_name, 'market' AS column_name, count(*) AS rows, count(*) - count("market") AS nulls, count(DISTINCT "market") AS distinct_values FROM telco_profiles
UNION ALL
SELECT 'telco_profiles' AS table_name, 'period' AS column_name, count(*) AS rows, count(*) - count("period") AS nulls, count(DISTINCT "period") AS distinct_values FROM telco_profiles
UNION ALL
SELECT 'telco_profiles' AS table_name, 'ifa' AS column_name, count(*) AS rows, count(*) - count("ifa") AS nulls, count(DISTINCT "ifa") AS distinct_values FROM telco_profiles
UNION ALL
SELECT 'telco_profiles' AS table_name, 'gender' AS column_name, count(*) AS rows, count(*) - count("gender") AS nulls, count(DISTINCT "gender") AS distinct_values FROM telco_profiles
UNION ALL
SELECT 'telco_profiles' AS table_name, 'age_cat' AS column_name, count(*) AS rows, count(*) - count("age_cat") AS nulls, count(DISTINCT "age_cat") AS distinct_values FROM telco_profiles
UNION ALL
SELECT 'telco_profiles' AS table_name, 'cellular_carriers' AS column_name, count(*) AS rows, count(*) - count("cellular_carriers") AS nulls, count(DISTINCT "cellular_carriers") AS distinct_values FROM telco_profiles
UNION ALL
SELECT 'telco_profiles' AS table_name, 'connection_type' AS column_name, count(*) AS rows, count(*) - count("connection_type") AS nulls, count(DISTINCT "connection_type") AS distinct_values FROM telco_profiles
UNION ALL
SELECT 'telco_profiles' AS table_name, 'active_days' AS column_name, count(*) AS rows, count(*) - count("active_days") AS nulls, count(DISTINCT "active_days") AS distinct_values FROM telco_profiles
UNION ALL
SELECT 'telco_profiles' AS table_name, 'updated_at' AS column_name, count(*) AS rows, count(*) - count("updated_at") AS nulls, count(DISTINCT "updated_at") AS distinct_values FROM telco_profiles
UNION ALL
SELECT 'affluence_scores' AS table_name, 'market' AS column_name, count(*) AS rows, count(*) - count("market") AS nulls, count(DISTINCT "market") AS distinct_values FROM affluence_scores
UNION ALL
SELECT 'affluence_scores' AS table_name, 'period' AS column_name, count(*) AS rows, count(*) - count("period") AS nulls, count(DISTINCT "period") AS distinct_values FROM affluence_scores
UNION ALL
SELECT 'affluence_scores' AS table_name, 'ifa' AS column_name, count(*) AS rows, count(*) - count("ifa") AS nulls, count(DISTINCT "ifa") AS distinct_values FROM affluence_scores
UNION ALL
SELECT 'affluence_scores' AS table_name, 'final_affluence' AS column_name, count(*) AS rows, count(*) - count("final_affluence") AS nulls, count(DISTINCT "final_affluence") AS distinct_values FROM affluence_scores
UNION ALL
SELECT 'affluence_scores' AS table_name, 'affluence_score' AS column_name, count(*) AS rows, count(*) - count("affluence_score") AS nulls, count(DISTINCT "affluence_score") AS distinct_values FROM affluence_scores
UNION ALL
SELECT 'lifestage_members' AS table_name, 'market' AS column_name, count(*) AS rows, count(*) - count("market") AS nulls, count(DISTINCT "market") AS distinct_values FROM lifestage_members
UNION ALL
SELECT 'lifestage_members' AS table_name, 'period' AS column_name, count(*) AS rows, count(*) - count("period") AS nulls, count(DISTINCT "period") AS distinct_values FROM lifestage_members
UNION ALL
SELECT 'lifestage_members' AS table_name, 'segment' AS column_name, count(*) AS rows, count(*) - count("segment") AS nulls, count(DISTINCT "segment") AS distinct_values FROM lifestage_members
UNION ALL
SELECT 'lifestage_members' AS table_name, 'ifa' AS column_name, count(*) AS rows, count(*) - count("ifa") AS nulls, count(DISTINCT "ifa") AS distinct_values FROM lifestage_members
UNION ALL
SELECT 'home_locations' AS table_name, 'snapshot_period' AS column_name, count(*) AS rows, count(*) - count("snapshot_period") AS nulls, count(DISTINCT "snapshot_period") AS distinct_values FROM home_locations
UNION ALL
SELECT 'home_locations' AS table_name, 'market' AS column_name, count(*) AS rows, count(*) - count("market") AS nulls, count(DISTINCT "market") AS distinct_values FROM home_locations
UNION ALL
SELECT 'home_locations' AS table_name, 'ifa' AS column_name, count(*) AS rows, count(*) - count("ifa") AS nulls, count(DISTINCT "ifa") AS distinct_values FROM home_locations
UNION ALL
SELECT 'home_locations' AS table_name, 'home_geohash' AS column_name, count(*) AS rows, count(*) - count("home_geohash") AS nulls, count(DISTINCT "home_geohash") AS distinct_values FROM home_locations
UNION ALL
SELECT 'home_locations' AS table_name, 'home_latitude' AS column_name, count(*) AS rows, count(*) - count("home_latitude") AS nulls, count(DISTINCT "home_latitude") AS distinct_values FROM home_locations
UNION ALL
SELECT 'home_locations' AS table_name, 'home_longitude' AS column_name, count(*) AS rows, count(*) - count("home_longitude") AS nulls, count(DISTINCT "home_longitude") AS distinct_values FROM home_locations
UNION ALL
SELECT 'home_locations' AS table_name, 'home_total_month' AS column_name, count(*) AS rows, count(*) - count("home_total_month") AS nulls, count(DISTINCT "home_total_month") AS distinct_values FROM home_locations
UNION ALL
SELECT 'home_locations' AS table_name, 'home_total_days' AS column_name, count(*) AS rows, count(*) - count("home_total_days") AS nulls, count(DISTINCT "home_total_days") AS distinct_values FROM home_locations
UNION ALL
SELECT 'home_locations' AS table_name, 'home_total_weekdays' AS column_name, count(*) AS rows, count(*) - count("home_total_weekdays") AS nulls, count(DISTINCT "home_total_weekdays") AS distinct_values FROM home_locations
UNION ALL
SELECT 'home_locations' AS table_name, 'home_total_hour' AS column_name, count(*) AS rows, count(*) - count("home_total_hour") AS nulls, count(DISTINCT "home_total_hour") AS distinct_values FROM home_locations
UNION ALL
SELECT 'home_locations' AS table_name, 'home_weekdays' AS column_name, count(*) AS rows, count(*) - count("home_weekdays") AS nulls, count(DISTINCT "home_weekdays") AS distinct_values FROM home_locations
UNION ALL
SELECT 'home_locations' AS table_name, 'home_average_days_per_month' AS column_name, count(*) AS rows, count(*) - count("home_average_days_per_month") AS nulls, count(DISTINCT "home_average_days_per_month") AS distinct_values FROM home_locations
UNION ALL
SELECT 'home_locations' AS table_name, 'home_country' AS column_name, count(*) AS rows, count(*) - count("home_country") AS nulls, count(DISTINCT "home_country") AS distinct_values FROM home_locations
UNION ALL
SELECT 'home_locations' AS table_name, 'home_state' AS column_name, count(*) AS rows, count(*) - count("home_state") AS nulls, count(DISTINCT "home_state") AS distinct_values FROM home_locations
UNION ALL
SELECT 'home_locations' AS table_name, 'home_district' AS column_name, count(*) AS rows, count(*) - count("home_district") AS nulls, count(DISTINCT "home_district") AS distinct_values FROM home_locations
UNION ALL
SELECT 'home_locations' AS table_name, 'home_parlimen' AS column_name, count(*) AS rows, count(*) - count("home_parlimen") AS nulls, count(DISTINCT "home_parlimen") AS distinct_values FROM home_locations
UNION ALL
SELECT 'home_locations' AS table_name, 'home_province' AS column_name, count(*) AS rows, count(*) - count("home_province") AS nulls, count(DISTINCT "home_province") AS distinct_values FROM home_locations
UNION ALL
SELECT 'home_locations' AS table_name, 'home_sub_district' AS column_name, count(*) AS rows, count(*) - count("home_sub_district") AS nulls, count(DISTINCT "home_sub_district") AS distinct_values FROM home_locations
UNION ALL
SELECT 'households' AS table_name, 'household_id' AS column_name, count(*) AS rows, count(*) - count("household_id") AS nulls, count(DISTINCT "household_id") AS distinct_values FROM households
UNION ALL
SELECT 'households' AS table_name, 'market' AS column_name, count(*) AS rows, count(*) - count("market") AS nulls, count(DISTINCT "market") AS distinct_values FROM households
UNION ALL
SELECT 'households' AS table_name, 'home_geohash' AS column_name, count(*) AS rows, count(*) - count("home_geohash") AS nulls, count(DISTINCT "home_geohash") AS distinct_values FROM households
UNION ALL
SELECT 'households' AS table_name, 'household_size' AS column_name, count(*) AS rows, count(*) - count("household_size") AS nulls, count(DISTINCT "household_size") AS distinct_values FROM households
UNION ALL
SELECT 'households' AS table_name, 'household_members' AS column_name, count(*) AS rows, count(*) - count("household_members") AS nulls, count(DISTINCT "household_members") AS distinct_values FROM households
UNION ALL
SELECT 'geohash_areas' AS table_name, 'geohash6' AS column_name, count(*) AS rows, count(*) - count("geohash6") AS nulls, count(DISTINCT "geohash6") AS distinct_values FROM geohash_areas
UNION ALL
SELECT 'geohash_areas' AS table_name, 'market' AS column_name, count(*) AS rows, count(*) - count("market") AS nulls, count(DISTINCT "market") AS distinct_values FROM geohash_areas
UNION ALL
SELECT 'geohash_areas' AS table_name, 'admin1' AS column_name, count(*) AS rows, count(*) - count("admin1") AS nulls, count(DISTINCT "admin1") AS distinct_values FROM geohash_areas
UNION ALL
SELECT 'geohash_areas' AS table_name, 'admin2' AS column_name, count(*) AS rows, count(*) - count("admin2") AS nulls, count(DISTINCT "admin2") AS distinct_values FROM geohash_areas
UNION ALL
SELECT 'geohash_areas' AS table_name, 'admin3' AS column_name, count(*) AS rows, count(*) - count("admin3") AS nulls, count(DISTINCT "admin3") AS distinct_values FROM geohash_areas
UNION ALL
SELECT 'geohash_areas' AS table_name, 'geo_area' AS column_name, count(*) AS rows, count(*) - count("geo_area") AS nulls, count(DISTINCT "geo_area") AS distinct_values FROM geohash_areas
