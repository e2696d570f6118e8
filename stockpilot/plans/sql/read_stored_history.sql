-- read_stored_history: expected result in DuckDB SQL over the input tables (views named after the tables).
SELECT row_no, ship_date, item_id, quantity, product_amount, warehouse_id, postal_code, cluster, sales FROM shipment_history
WHERE NOT (ship_date IS NULL AND item_id IS NULL AND quantity IS NULL AND product_amount IS NULL AND warehouse_id IS NULL
           AND postal_code IS NULL AND cluster IS NULL AND sales IS NULL)
