-- project_ledger: expected result in DuckDB SQL over the input tables (views named after the tables).
WITH pledger AS (
  SELECT entry_id AS seq, report_id, ledger_date, asin AS item_id, location AS warehouse_id, ending_balance::BIGINT AS balance
  FROM ledger_entries
)
SELECT seq, report_id, ledger_date, item_id, warehouse_id, balance FROM pledger
