-- Each chain's newest devices at every month's end, looked up for each month's switchers.
WITH RECURSIVE changes AS (
  SELECT DISTINCT * FROM switch_history
  WHERE old_ifa <> new_ifa AND old_ifa <> '00000000-0000-0000-0000-000000000000'
    AND new_ifa <> '00000000-0000-0000-0000-000000000000'
), links AS (
  SELECT market, old_ifa AS a, new_ifa AS b FROM changes UNION SELECT market, new_ifa, old_ifa FROM changes
), reach(market, node, label) AS (
  SELECT market, a, a FROM links
  UNION
  SELECT r.market, l.b, r.label FROM reach r JOIN links l ON l.market = r.market AND l.a = r.node
), chains AS (
  SELECT market, node, min(label) AS chain FROM reach GROUP BY ALL
), placed AS (
  SELECT c.*, chain FROM changes c JOIN chains ON chains.market = c.market AND node = new_ifa
), months AS (
  SELECT unnest(generate_series((SELECT date_trunc('month', min(switched_on)) FROM changes),
    (SELECT date_trunc('month', max(switched_on)) FROM changes), INTERVAL 1 MONTH))::DATE AS month
), latest AS (
  SELECT market, chain, month, max(switched_on) AS switched_on
  FROM placed JOIN months ON switched_on < month + INTERVAL 1 MONTH GROUP BY ALL
), newest AS (
  SELECT DISTINCT l.market, l.month, p.new_ifa
  FROM latest l JOIN placed p ON p.market = l.market AND p.chain = l.chain AND p.switched_on = l.switched_on
), switchers AS (
  SELECT DISTINCT market, date_trunc('month', switched_on)::DATE AS cohort, old_ifa, new_ifa FROM changes
)
SELECT s.market, strftime(s.cohort, '%Y%m') AS cohort, strftime(m.month, '%Y%m') AS month,
  count(*) AS switchers, count(n.new_ifa) AS retained, count(n.new_ifa) / count(*) AS retention
FROM switchers s JOIN months m ON m.month > s.cohort
LEFT JOIN newest n ON n.market = s.market AND n.month = m.month AND n.new_ifa = s.new_ifa
GROUP BY s.market, s.cohort, m.month
