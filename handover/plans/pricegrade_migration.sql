-- Moves between price grades per market and month with their direction.
SELECT market, period, device_old.pricegrade AS old_pricegrade, device_new.pricegrade AS new_pricegrade,
  CASE
    WHEN device_old.pricegrade IN ('1', '2', '3', '4', '5') AND device_new.pricegrade IN ('1', '2', '3', '4', '5') THEN
      CASE
        WHEN CAST(device_new.pricegrade AS INTEGER) < CAST(device_old.pricegrade AS INTEGER) THEN 'up'
        WHEN CAST(device_new.pricegrade AS INTEGER) > CAST(device_old.pricegrade AS INTEGER) THEN 'down'
        ELSE 'same'
      END
  END AS direction,
  count(*) AS switches
FROM device_switches
GROUP BY market, period, device_old.pricegrade, device_new.pricegrade
