-- Number of chains per market and chain size.
WITH RECURSIVE e AS (
  SELECT DISTINCT market, least(old_ifa, new_ifa) AS u, greatest(old_ifa, new_ifa) AS v
  FROM device_switches
  WHERE old_ifa IS NOT NULL AND new_ifa IS NOT NULL
    AND old_ifa <> '00000000-0000-0000-0000-000000000000' AND new_ifa <> '00000000-0000-0000-0000-000000000000'
),
d AS (SELECT market, u AS a, v AS b FROM e UNION ALL SELECT market, v, u FROM e),
reach(market, node, lbl) AS (
  SELECT market, a, a FROM d
  UNION
  SELECT r.market, d.b, r.lbl FROM reach r JOIN d ON d.market = r.market AND d.a = r.node
),
comp AS (SELECT market, node, min(lbl) AS chain_id FROM reach GROUP BY market, node),
sizes AS (SELECT market, chain_id, count(*) AS chain_ids FROM comp GROUP BY ALL)
SELECT market, chain_ids, count(*) AS chains FROM sizes GROUP BY ALL
