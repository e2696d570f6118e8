-- dedup_history: expected result in DuckDB SQL over the input tables (views named after the tables).
WITH dedup AS (
  SELECT max(row_no) AS row_no, ship_date, item_id, quantity, product_amount, warehouse_id, postal_code, cluster, sales
  FROM shipment_history
  GROUP BY ship_date, item_id, quantity, product_amount, warehouse_id, postal_code, cluster, sales
)
SELECT row_no, ship_date, item_id, quantity, product_amount, warehouse_id, postal_code, cluster, sales FROM dedup
