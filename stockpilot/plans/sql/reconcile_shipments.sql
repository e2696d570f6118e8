-- reconcile_shipments: expected result in DuckDB SQL over the input tables (views named after the tables).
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
archive AS (
  SELECT * FROM ledger_entries QUALIFY report_id = max(report_id) OVER (PARTITION BY ledger_date, asin, location, disposition)
),
reported AS (
  SELECT ship_date, regexp_replace(item_id, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS item_id, quantity, product_amount, regexp_replace(warehouse_id, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS warehouse_id, postal_code, sales FROM shipment_history
  UNION
  SELECT ship_date, regexp_replace(item_id, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS item_id, quantity, product_amount, regexp_replace(warehouse_id, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS warehouse_id, postal_code, sales FROM upload
),
sides AS (
  SELECT ship_date, item_id, warehouse_id, coalesce(quantity, 0) AS reported, 0 AS ledger, 'r' AS side FROM reported
  UNION ALL
  SELECT ledger_date, regexp_replace(asin, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), regexp_replace(location, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 0, coalesce(-customer_shipments, 0), 'l' FROM archive
),
complete AS (
  SELECT * FROM sides WHERE ship_date IS NOT NULL AND item_id IS NOT NULL AND warehouse_id IS NOT NULL
),
spans AS (
  SELECT side, min(ship_date) AS first_date, max(ship_date) AS last_date FROM complete GROUP BY side
)
SELECT ship_date, item_id, warehouse_id, sum(reported)::BIGINT AS reported_units, sum(ledger)::BIGINT AS ledger_units
FROM complete
WHERE (SELECT count(*) FROM spans) = 2
  AND ship_date BETWEEN (SELECT max(first_date) FROM spans) AND (SELECT min(last_date) FROM spans)
GROUP BY 1, 2, 3 HAVING sum(reported) <> sum(ledger)
