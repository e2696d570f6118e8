-- inventory_freshness_date: expected result in DuckDB SQL over the input tables (views named after the tables).
WITH stored AS (
  SELECT item_id, warehouse_id, current_stock::BIGINT AS current_stock,
         try_strptime(last_order_date, '%Y-%m-%d')::DATE AS last_order_date, days_since_last_order::BIGINT AS days_since_last_order
  FROM inventory_summary
)
SELECT max(last_order_date) AS latest_date FROM stored
