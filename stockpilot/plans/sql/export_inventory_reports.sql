-- export_inventory_reports: expected result in DuckDB SQL over the input tables (views named after the tables).
WITH stored AS (
  SELECT item_id, warehouse_id, current_stock::BIGINT AS current_stock,
         try_strptime(last_order_date, '%Y-%m-%d')::DATE AS last_order_date, days_since_last_order::BIGINT AS days_since_last_order
  FROM inventory_summary
),
pledger AS (
  SELECT entry_id AS seq, report_id, ledger_date, asin AS item_id, location AS warehouse_id, ending_balance::BIGINT AS balance
  FROM ledger_entries
),
ordered AS (
  SELECT *, lag(balance) OVER (PARTITION BY item_id, warehouse_id ORDER BY ledger_date ASC NULLS LAST, seq) AS prev,
         row_number() OVER (PARTITION BY item_id, warehouse_id ORDER BY ledger_date DESC NULLS FIRST, seq DESC) AS rk_last
  FROM pledger WHERE item_id IS NOT NULL AND warehouse_id IS NOT NULL
),
lsum AS (
  SELECT item_id, warehouse_id,
         max(CASE WHEN rk_last = 1 THEN balance END)::BIGINT AS current_stock,
         max(CASE WHEN balance < prev THEN ledger_date END) AS last_order_date,
         date_diff('day', max(CASE WHEN balance < prev THEN ledger_date END), DATE '2025-07-10')::BIGINT AS days_since_last_order
  FROM ordered GROUP BY 1, 2
),
both_ AS (
  SELECT *, false AS is_new FROM stored UNION ALL SELECT *, true AS is_new FROM lsum
),
merged AS (
  SELECT item_id, warehouse_id, current_stock, last_order_date, days_since_last_order FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id, warehouse_id
              ORDER BY last_order_date DESC NULLS FIRST, is_new DESC, current_stock DESC NULLS LAST, days_since_last_order DESC NULLS LAST) AS rk FROM both_)
  WHERE rk = 1
),
updated AS (
  SELECT * FROM merged WHERE current_stock IS DISTINCT FROM 0
)
SELECT 'full' AS report, item_id, warehouse_id, current_stock, coalesce(strftime(last_order_date, '%Y-%m-%d'), '') AS last_order_date, days_since_last_order FROM updated
UNION ALL
SELECT 'filtered', item_id, warehouse_id, current_stock, coalesce(strftime(last_order_date, '%Y-%m-%d'), ''), days_since_last_order FROM updated
WHERE item_id IN (SELECT asin FROM (SELECT DISTINCT asin FROM ledger_entries WHERE asin IS NOT NULL ORDER BY asin LIMIT 10)) AND warehouse_id IN (SELECT location FROM (SELECT DISTINCT location FROM ledger_entries WHERE location IS NOT NULL AND asin IN (SELECT asin FROM (SELECT DISTINCT asin FROM ledger_entries WHERE asin IS NOT NULL ORDER BY asin LIMIT 10)) ORDER BY location LIMIT 2))
