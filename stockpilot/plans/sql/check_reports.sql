-- check_reports: expected result in DuckDB SQL over the input tables (views named after the tables).
WITH upload AS (
  SELECT line_no,
         CASE WHEN regexp_matches(substr(customer_shipment_date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN try_strptime(substr(customer_shipment_date, 1, 10), '%Y-%m-%d')::DATE END AS ship_date,
         asin AS item_id, quantity, product_amount, fc AS warehouse_id,
         CASE WHEN regexp_matches(regexp_replace(shipment_to_postal_code, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[0-9]+$')
              THEN TRY_CAST(regexp_replace(shipment_to_postal_code, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) END AS postal_code,
         CAST(quantity * product_amount AS DECIMAL(28,2)) AS sales
  FROM shipment_upload
),
points AS (
  SELECT postal_code FROM (
    SELECT postal_code, arg_max({'lat': lat, 'lon': lon}, line_no) AS p FROM postal_points WHERE postal_code IS NOT NULL GROUP BY postal_code)
  WHERE p.lat IS NOT NULL AND p.lon IS NOT NULL
),
mapped AS (
  SELECT DISTINCT regexp_replace(member, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS warehouse_id
  FROM (UNPIVOT cluster_map ON COLUMNS(* EXCLUDE (cluster, seq)) INTO NAME slot VALUE member)
),
sales_lines AS (SELECT *, regexp_replace(warehouse_id, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS wh FROM upload),
ledger_lines AS (SELECT *, regexp_replace(location, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS wh FROM ledger_entries)
SELECT 'sales' AS source, line_no AS row_id, 'no date' AS problem FROM sales_lines WHERE ship_date IS NULL
UNION ALL SELECT 'sales', line_no, 'no item' FROM sales_lines WHERE coalesce(regexp_replace(item_id, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') = ''
UNION ALL SELECT 'sales', line_no, 'no cluster' FROM sales_lines WHERE wh IS NULL OR wh NOT IN (SELECT warehouse_id FROM mapped)
UNION ALL SELECT 'sales', line_no, 'no sales' FROM sales_lines WHERE sales IS NULL
UNION ALL SELECT 'sales', line_no, 'no destination' FROM sales_lines
  WHERE postal_code IS NULL OR postal_code NOT IN (SELECT postal_code FROM points)
UNION ALL SELECT 'sales', line_no, 'no origin' FROM sales_lines
  WHERE wh IS NULL OR wh NOT IN (SELECT w.warehouse_id FROM warehouses w JOIN points p ON w.postal_code = p.postal_code)
UNION ALL SELECT 'ledger', entry_id, 'no date' FROM ledger_lines WHERE ledger_date IS NULL
UNION ALL SELECT 'ledger', entry_id, 'no item' FROM ledger_lines WHERE coalesce(regexp_replace(asin, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') = ''
UNION ALL SELECT 'ledger', entry_id, 'no cluster' FROM ledger_lines WHERE wh IS NULL OR wh NOT IN (SELECT warehouse_id FROM mapped)
UNION ALL SELECT 'ledger', entry_id, 'no balance' FROM ledger_lines WHERE ending_balance IS NULL
