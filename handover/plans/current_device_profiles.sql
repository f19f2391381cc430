-- Each device in use, its line of earlier devices walked step by step.
WITH RECURSIVE changes AS (
  SELECT DISTINCT * FROM switch_history
  WHERE old_ifa <> new_ifa AND old_ifa <> '00000000-0000-0000-0000-000000000000'
    AND new_ifa <> '00000000-0000-0000-0000-000000000000'
), adoptions AS (
  SELECT market, new_ifa AS ifa, switched_on AS day, min(old_ifa) AS replaced FROM changes GROUP BY ALL
), held AS (
  SELECT * FROM adoptions a
  WHERE day = (SELECT max(day) FROM adoptions b WHERE b.market = a.market AND b.ifa = a.ifa)
    AND NOT EXISTS (SELECT 1 FROM changes c WHERE c.market = a.market AND c.old_ifa = a.ifa AND c.switched_on >= a.day)
), line(market, held, step, device, before) AS (
  SELECT market, ifa, 0, ifa, day + 1 FROM held
  UNION ALL
  SELECT l.market, l.held, l.step + 1, a.replaced, a.day
  FROM line l JOIN adoptions a ON a.market = l.market AND a.ifa = l.device
    AND a.day = (SELECT max(day) FROM adoptions b WHERE b.market = l.market AND b.ifa = l.device AND b.day < l.before)
), telco AS (
  SELECT market, period, ifa, gender, age_cat FROM telco_profiles
  QUALIFY row_number() OVER (PARTITION BY market, period, ifa
    ORDER BY updated_at DESC NULLS LAST, gender NULLS LAST, age_cat NULLS LAST,
      connection_type NULLS LAST, active_days NULLS LAST) = 1
), affluence AS (
  SELECT market, period, ifa, final_affluence FROM affluence_scores
  QUALIFY row_number() OVER (PARTITION BY market, period, ifa
    ORDER BY affluence_score DESC NULLS LAST, final_affluence NULLS LAST) = 1
), profile AS (
  SELECT market, ifa, arg_max(gender, period) FILTER (gender IS NOT NULL) AS gender,
    arg_max(age_cat, period) FILTER (age_cat IS NOT NULL) AS age_cat FROM telco GROUP BY ALL
), class AS (
  SELECT market, ifa, arg_max(final_affluence, period) FILTER (final_affluence IS NOT NULL) AS affluence FROM affluence GROUP BY ALL
), home AS (
  SELECT market, ifa, substr(home_geohash, 1, 6) AS cell FROM home_locations
  QUALIFY row_number() OVER (PARTITION BY market, ifa
    ORDER BY home_total_days DESC NULLS LAST, home_total_hour DESC NULLS LAST, home_geohash NULLS LAST) = 1
)
SELECT h.market, h.ifa, h.day AS held_since, max(l.step)::BIGINT AS changes,
  arg_min(p.gender, l.step) FILTER (p.gender IS NOT NULL) AS gender, arg_min(p.age_cat, l.step) FILTER (p.age_cat IS NOT NULL) AS age_cat,
  arg_min(c.affluence, l.step) FILTER (c.affluence IS NOT NULL) AS affluence,
  arg_min(m.cell, l.step) FILTER (m.cell IS NOT NULL) AS home_geohash6
FROM held h JOIN line l ON l.market = h.market AND l.held = h.ifa
LEFT JOIN profile p ON p.market = l.market AND p.ifa = l.device
LEFT JOIN class c ON c.market = l.market AND c.ifa = l.device
LEFT JOIN home m ON m.market = l.market AND m.ifa = l.device
GROUP BY h.market, h.ifa, h.day
