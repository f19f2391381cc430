-- Malaysian switch rows once per distinct affluence class of the same period.
WITH a AS (SELECT DISTINCT period, ifa, final_affluence FROM affluence_scores)
SELECT s.period, a.final_affluence AS affluence, count(*) AS switches,
  avg(s.device_old.price) AS avg_old_price, avg(s.device_new.price) AS avg_new_price
FROM device_switches s
LEFT JOIN a ON a.period = s.period AND a.ifa = s.old_ifa
WHERE s.market = 'MY'
GROUP BY ALL
