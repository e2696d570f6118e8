-- stockout_periods: expected result in DuckDB SQL over the input tables (views named after the tables).
WITH cm_long AS (
  SELECT cluster, seq, member FROM (UNPIVOT cluster_map ON COLUMNS(* EXCLUDE (cluster, seq)) INTO NAME slot VALUE member)
  WHERE member IS NOT NULL
),
lookup AS (
  SELECT regexp_replace(member, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS warehouse_id, arg_max(regexp_replace(cluster, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), seq) AS cluster FROM cm_long GROUP BY 1
),
archive AS (
  SELECT * FROM ledger_entries QUALIFY report_id = max(report_id) OVER (PARTITION BY ledger_date, asin, location, disposition)
),
days AS (
  SELECT regexp_replace(asin, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS item_id, l.cluster, ledger_date, sum(ending_balance) <= 0 AS is_out, sum(coalesce(-customer_shipments, 0)) AS shipped
  FROM archive JOIN lookup l ON regexp_replace(location, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = l.warehouse_id
  WHERE ledger_date IS NOT NULL AND asin IS NOT NULL AND ending_balance IS NOT NULL
  GROUP BY 1, 2, 3
),
marked AS (
  SELECT *, count(*) FILTER (NOT is_out) OVER (PARTITION BY item_id, cluster ORDER BY ledger_date) AS run,
         avg(shipped) FILTER (NOT is_out) OVER (PARTITION BY item_id, cluster) AS usual,
         max(ledger_date) OVER (PARTITION BY item_id, cluster) AS last_date
  FROM days
)
SELECT item_id, cluster, min(ledger_date) AS start_date, max(ledger_date) AS end_date, count(*) AS days_out,
       max(ledger_date) = max(last_date) AS still_out, sum(shipped)::BIGINT AS shipped_units, count(*) * max(usual) AS usual_units
FROM marked WHERE is_out GROUP BY item_id, cluster, run
