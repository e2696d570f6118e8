-- attach_stock: expected result in DuckDB SQL over the input tables (views named after the tables).
WITH cm_long AS (
  SELECT cluster, seq, member FROM (UNPIVOT cluster_map ON COLUMNS(* EXCLUDE (cluster, seq)) INTO NAME slot VALUE member)
  WHERE member IS NOT NULL
),
lookup AS (
  SELECT regexp_replace(member, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS warehouse_id, arg_max(regexp_replace(cluster, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), seq) AS cluster FROM cm_long GROUP BY 1
),
sales AS (
  SELECT h.* EXCLUDE (cluster), coalesce(l.cluster, 'Unknown') AS cluster
  FROM shipment_history h LEFT JOIN lookup l ON regexp_replace(h.warehouse_id, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = l.warehouse_id
),
anchor AS (SELECT max(ship_date) AS L FROM shipment_history),
aged AS (
  SELECT *, date_diff('day', ship_date, (SELECT L FROM anchor)) AS age, coalesce(quantity, 0) AS q FROM sales WHERE item_id IS NOT NULL
),
prof AS (
  SELECT item_id, cluster, CAST(coalesce(sum(sales), 0) AS DECIMAL(38,2)) AS revenue,
         max(ship_date) AS last_order_date,
         date_diff('day', max(ship_date), (SELECT L FROM anchor))::BIGINT AS days_since_last_order,
         [coalesce(sum(CASE WHEN age >= 0 AND age < 30 THEN q END), 0)::BIGINT, coalesce(sum(CASE WHEN age >= 30 AND age < 60 THEN q END), 0)::BIGINT, coalesce(sum(CASE WHEN age >= 60 AND age < 90 THEN q END), 0)::BIGINT, coalesce(sum(CASE WHEN age >= 90 AND age < 120 THEN q END), 0)::BIGINT, coalesce(sum(CASE WHEN age >= 120 AND age < 150 THEN q END), 0)::BIGINT, coalesce(sum(CASE WHEN age >= 150 AND age < 180 THEN q END), 0)::BIGINT, coalesce(sum(CASE WHEN age >= 180 AND age < 210 THEN q END), 0)::BIGINT, coalesce(sum(CASE WHEN age >= 210 AND age < 240 THEN q END), 0)::BIGINT, coalesce(sum(CASE WHEN age >= 240 AND age < 270 THEN q END), 0)::BIGINT, coalesce(sum(CASE WHEN age >= 270 AND age < 300 THEN q END), 0)::BIGINT, coalesce(sum(CASE WHEN age >= 300 AND age < 330 THEN q END), 0)::BIGINT, coalesce(sum(CASE WHEN age >= 330 AND age < 360 THEN q END), 0)::BIGINT] AS S, [coalesce(sum(CASE WHEN age >= 0 AND age <= 30 THEN q END), 0)::BIGINT, coalesce(sum(CASE WHEN age >= 30 AND age <= 60 THEN q END), 0)::BIGINT, coalesce(sum(CASE WHEN age >= 60 AND age <= 90 THEN q END), 0)::BIGINT, coalesce(sum(CASE WHEN age >= 90 AND age <= 120 THEN q END), 0)::BIGINT, coalesce(sum(CASE WHEN age >= 120 AND age <= 150 THEN q END), 0)::BIGINT, coalesce(sum(CASE WHEN age >= 150 AND age <= 180 THEN q END), 0)::BIGINT, coalesce(sum(CASE WHEN age >= 180 AND age <= 210 THEN q END), 0)::BIGINT, coalesce(sum(CASE WHEN age >= 210 AND age <= 240 THEN q END), 0)::BIGINT, coalesce(sum(CASE WHEN age >= 240 AND age <= 270 THEN q END), 0)::BIGINT, coalesce(sum(CASE WHEN age >= 270 AND age <= 300 THEN q END), 0)::BIGINT, coalesce(sum(CASE WHEN age >= 300 AND age <= 330 THEN q END), 0)::BIGINT, coalesce(sum(CASE WHEN age >= 330 AND age <= 360 THEN q END), 0)::BIGINT] AS C,
         coalesce(sum(CASE WHEN age < 28 THEN q END), 0)::BIGINT AS recent_q
  FROM aged GROUP BY item_id, cluster
),
seg AS (
  SELECT *, CASE WHEN 5 * sum(revenue) OVER (ORDER BY revenue DESC, item_id, cluster ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                      <= 4 * sum(revenue) OVER () THEN 'Majority' ELSE 'Minority' END AS category
  FROM prof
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
SELECT seg.item_id, seg.cluster, seg.category, coalesce(stock.stock_available, 0)::BIGINT AS stock_available FROM seg LEFT JOIN stock USING (item_id, cluster)
