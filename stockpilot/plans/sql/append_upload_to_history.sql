-- append_upload_to_history: expected result in DuckDB SQL over the input tables (views named after the tables).
WITH upload AS (
  SELECT line_no,
         CASE WHEN regexp_matches(substr(customer_shipment_date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN try_strptime(substr(customer_shipment_date, 1, 10), '%Y-%m-%d')::DATE END AS ship_date,
         asin AS item_id, quantity, product_amount, fc AS warehouse_id,
         CASE WHEN regexp_matches(regexp_replace(shipment_to_postal_code, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[0-9]+$')
              THEN TRY_CAST(regexp_replace(shipment_to_postal_code, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) END AS postal_code,
         CAST(quantity * product_amount AS DECIMAL(28,2)) AS sales
  FROM shipment_upload
)
SELECT row_no, ship_date, item_id, quantity, product_amount, warehouse_id, postal_code, cluster, sales FROM shipment_history
UNION ALL
SELECT NULL::BIGINT, ship_date, item_id, quantity, product_amount, warehouse_id, postal_code, NULL::VARCHAR, sales FROM upload
