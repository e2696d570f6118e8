-- current_stock: expected result in DuckDB SQL over the input tables (views named after the tables).
WITH pledger AS (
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
)
SELECT item_id, warehouse_id, current_stock FROM lsum
