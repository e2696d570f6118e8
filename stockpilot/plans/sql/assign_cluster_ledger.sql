-- assign_cluster_ledger: expected result in DuckDB SQL over the input tables (views named after the tables).
WITH cm_long AS (
  SELECT cluster, seq, member FROM (UNPIVOT cluster_map ON COLUMNS(* EXCLUDE (cluster, seq)) INTO NAME slot VALUE member)
  WHERE member IS NOT NULL
),
lookup AS (
  SELECT regexp_replace(member, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS warehouse_id, arg_max(regexp_replace(cluster, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), seq) AS cluster FROM cm_long GROUP BY 1
),
nledger AS (
  SELECT entry_id AS seq, report_id, ledger_date, regexp_replace(asin, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS item_id, regexp_replace(location, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS warehouse_id,
         coalesce(ending_balance, 0)::BIGINT AS balance
  FROM ledger_entries
),
cledger AS (
  SELECT n.seq, n.ledger_date, n.item_id, n.warehouse_id, l.cluster, n.balance
  FROM nledger n JOIN lookup l ON n.warehouse_id = l.warehouse_id
),
snap AS (
  SELECT c.* FROM cledger c
  JOIN (SELECT item_id, cluster, max(ledger_date) AS d FROM cledger WHERE item_id IS NOT NULL GROUP BY 1, 2) m
    ON c.item_id = m.item_id AND c.cluster = m.cluster AND c.ledger_date = m.d
),
stock AS (
  SELECT item_id, cluster, coalesce(sum(balance), 0)::BIGINT AS stock_available FROM snap GROUP BY 1, 2
)
SELECT seq, ledger_date, item_id, warehouse_id, cluster, balance FROM cledger
