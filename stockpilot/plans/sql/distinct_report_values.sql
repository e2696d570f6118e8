-- distinct_report_values: expected result in DuckDB SQL over the input tables (views named after the tables).
WITH cm_long AS (
  SELECT cluster, seq, member FROM (UNPIVOT cluster_map ON COLUMNS(* EXCLUDE (cluster, seq)) INTO NAME slot VALUE member)
  WHERE member IS NOT NULL
),
lookup AS (
  SELECT regexp_replace(member, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS warehouse_id, arg_max(regexp_replace(cluster, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), seq) AS cluster FROM cm_long GROUP BY 1
),
coords AS (
  SELECT postal_code, arg_max(p, line_no).lat AS lat, arg_max(p, line_no).lon AS lon
  FROM (SELECT postal_code, line_no, {'lat': lat, 'lon': lon} AS p FROM postal_points WHERE postal_code IS NOT NULL)
  GROUP BY postal_code
),
whpts AS (
  SELECT w.warehouse_id, w.priority, c.lat, c.lon FROM warehouses w LEFT JOIN coords c ON w.postal_code = c.postal_code
),
pairs AS (
  SELECT d.postal_code, d.lat AS dlat, d.lon AS dlon, w.warehouse_id, w.priority, w.lat AS wlat, w.lon AS wlon
  FROM coords d, whpts w
  WHERE d.lat IS NOT NULL AND d.lon IS NOT NULL AND w.lat IS NOT NULL AND w.lon IS NOT NULL
),
pair_km_p AS (
  SELECT *, atan((1 - (1.0/298.257223563)) * tan(radians(dlat))) AS _b1, atan((1 - (1.0/298.257223563)) * tan(radians(wlat))) AS _b2,
         radians(dlon) AS _l1, radians(wlon) AS _l2
  FROM pairs
),
pair_km_q AS (
  SELECT *, pow(sin((_b2 - _b1) / 2), 2) + cos(_b1) * cos(_b2) * pow(sin((_l2 - _l1) / 2), 2) AS _hav,
         (_b1 + _b2) / 2 AS _P, (_b2 - _b1) / 2 AS _Q
  FROM pair_km_p
),
pair_km_r AS (
  SELECT *, 2 * asin(least(1.0, sqrt(_hav))) AS _sigma FROM pair_km_q
),
pair_km AS (
  SELECT * EXCLUDE (_b1, _b2, _l1, _l2, _hav, _P, _Q, _sigma),
    CASE WHEN _hav IS NULL THEN NULL
         WHEN _hav <= 0 THEN 0.0
         WHEN _hav >= 1 THEN 6378.137 * _sigma
         ELSE 6378.137 * (_sigma - (1.0/298.257223563) / 2 * (
              (_sigma - sin(_sigma)) * pow(sin(_P), 2) * pow(cos(_Q), 2) / (1 - _hav)
            + (_sigma + sin(_sigma)) * pow(cos(_P), 2) * pow(sin(_Q), 2) / _hav))
    END AS km
  FROM pair_km_r
),
nearest AS (
  SELECT postal_code, arg_min({'w': warehouse_id, 'km': km}, [km, priority]) AS best FROM pair_km GROUP BY postal_code
),
dedup AS (
  SELECT max(row_no) AS row_no, ship_date, item_id, quantity, product_amount, warehouse_id, postal_code, cluster, sales
  FROM shipment_history
  GROUP BY ship_date, item_id, quantity, product_amount, warehouse_id, postal_code, cluster, sales
),
upload AS (
  SELECT line_no,
         CASE WHEN regexp_matches(substr(customer_shipment_date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN try_strptime(substr(customer_shipment_date, 1, 10), '%Y-%m-%d')::DATE END AS ship_date,
         asin AS item_id, quantity, product_amount, fc AS warehouse_id,
         CASE WHEN regexp_matches(regexp_replace(shipment_to_postal_code, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[0-9]+$')
              THEN TRY_CAST(regexp_replace(shipment_to_postal_code, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) END AS postal_code,
         CAST(quantity * product_amount AS DECIMAL(28,2)) AS sales
  FROM shipment_upload
),
stacked AS (
  SELECT ship_date, item_id, quantity, product_amount, warehouse_id, postal_code, sales FROM dedup
  UNION ALL
  SELECT ship_date, item_id, quantity, product_amount, warehouse_id, postal_code, sales FROM upload
),
moved_in AS (
  SELECT s.*, regexp_replace(s.warehouse_id, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS _w, w.lat AS wlat, w.lon AS wlon, d.lat AS dlat, d.lon AS dlon, n.best.w AS _near
  FROM stacked s
  LEFT JOIN whpts w ON regexp_replace(s.warehouse_id, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = w.warehouse_id
  LEFT JOIN coords d ON s.postal_code = d.postal_code
  LEFT JOIN nearest n ON s.postal_code = n.postal_code
),
moved_km_p AS (
  SELECT *, atan((1 - (1.0/298.257223563)) * tan(radians(dlat))) AS _b1, atan((1 - (1.0/298.257223563)) * tan(radians(wlat))) AS _b2,
         radians(dlon) AS _l1, radians(wlon) AS _l2
  FROM moved_in
),
moved_km_q AS (
  SELECT *, pow(sin((_b2 - _b1) / 2), 2) + cos(_b1) * cos(_b2) * pow(sin((_l2 - _l1) / 2), 2) AS _hav,
         (_b1 + _b2) / 2 AS _P, (_b2 - _b1) / 2 AS _Q
  FROM moved_km_p
),
moved_km_r AS (
  SELECT *, 2 * asin(least(1.0, sqrt(_hav))) AS _sigma FROM moved_km_q
),
moved_km AS (
  SELECT * EXCLUDE (_b1, _b2, _l1, _l2, _hav, _P, _Q, _sigma),
    CASE WHEN _hav IS NULL THEN NULL
         WHEN _hav <= 0 THEN 0.0
         WHEN _hav >= 1 THEN 6378.137 * _sigma
         ELSE 6378.137 * (_sigma - (1.0/298.257223563) / 2 * (
              (_sigma - sin(_sigma)) * pow(sin(_P), 2) * pow(cos(_Q), 2) / (1 - _hav)
            + (_sigma + sin(_sigma)) * pow(cos(_P), 2) * pow(sin(_Q), 2) / _hav))
    END AS km
  FROM moved_km_r
),
moved AS (
  SELECT * EXCLUDE (warehouse_id, _w, wlat, wlon, dlat, dlon, _near, km),
         CASE WHEN km > 300 THEN _near ELSE _w END AS warehouse_id
  FROM moved_km
),
combined AS (
  SELECT DISTINCT m.ship_date, m.item_id, m.quantity, m.product_amount, m.warehouse_id, m.postal_code,
         coalesce(l.cluster, 'Unknown') AS cluster, m.sales
  FROM moved m LEFT JOIN lookup l ON m.warehouse_id = l.warehouse_id
),
aged AS (
  SELECT *, date_diff('day', ship_date, (SELECT max(ship_date) FROM combined)) AS age, coalesce(quantity, 0) AS q FROM combined WHERE item_id IS NOT NULL
),
prof AS (
  SELECT item_id, cluster, CAST(coalesce(sum(sales), 0) AS DECIMAL(38,2)) AS revenue,
         max(ship_date) AS last_order_date,
         date_diff('day', max(ship_date), (SELECT max(ship_date) FROM combined))::BIGINT AS days_since_last_order,
         [coalesce(sum(CASE WHEN age >= 0 AND age < 30 THEN q END), 0)::BIGINT, coalesce(sum(CASE WHEN age >= 30 AND age < 60 THEN q END), 0)::BIGINT, coalesce(sum(CASE WHEN age >= 60 AND age < 90 THEN q END), 0)::BIGINT, coalesce(sum(CASE WHEN age >= 90 AND age < 120 THEN q END), 0)::BIGINT, coalesce(sum(CASE WHEN age >= 120 AND age < 150 THEN q END), 0)::BIGINT, coalesce(sum(CASE WHEN age >= 150 AND age < 180 THEN q END), 0)::BIGINT, coalesce(sum(CASE WHEN age >= 180 AND age < 210 THEN q END), 0)::BIGINT, coalesce(sum(CASE WHEN age >= 210 AND age < 240 THEN q END), 0)::BIGINT, coalesce(sum(CASE WHEN age >= 240 AND age < 270 THEN q END), 0)::BIGINT, coalesce(sum(CASE WHEN age >= 270 AND age < 300 THEN q END), 0)::BIGINT, coalesce(sum(CASE WHEN age >= 300 AND age < 330 THEN q END), 0)::BIGINT, coalesce(sum(CASE WHEN age >= 330 AND age < 360 THEN q END), 0)::BIGINT] AS S, [coalesce(sum(CASE WHEN age >= 0 AND age <= 30 THEN q END), 0)::BIGINT, coalesce(sum(CASE WHEN age >= 30 AND age <= 60 THEN q END), 0)::BIGINT, coalesce(sum(CASE WHEN age >= 60 AND age <= 90 THEN q END), 0)::BIGINT, coalesce(sum(CASE WHEN age >= 90 AND age <= 120 THEN q END), 0)::BIGINT, coalesce(sum(CASE WHEN age >= 120 AND age <= 150 THEN q END), 0)::BIGINT, coalesce(sum(CASE WHEN age >= 150 AND age <= 180 THEN q END), 0)::BIGINT, coalesce(sum(CASE WHEN age >= 180 AND age <= 210 THEN q END), 0)::BIGINT, coalesce(sum(CASE WHEN age >= 210 AND age <= 240 THEN q END), 0)::BIGINT, coalesce(sum(CASE WHEN age >= 240 AND age <= 270 THEN q END), 0)::BIGINT, coalesce(sum(CASE WHEN age >= 270 AND age <= 300 THEN q END), 0)::BIGINT, coalesce(sum(CASE WHEN age >= 300 AND age <= 330 THEN q END), 0)::BIGINT, coalesce(sum(CASE WHEN age >= 330 AND age <= 360 THEN q END), 0)::BIGINT] AS C,
         coalesce(sum(CASE WHEN age < 28 THEN q END), 0)::BIGINT AS recent_q
  FROM aged GROUP BY item_id, cluster
),
seg AS (
  SELECT *, CASE WHEN 5 * sum(revenue) OVER (ORDER BY revenue DESC, item_id, cluster ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                      <= 4 * sum(revenue) OVER () THEN 'Majority' ELSE 'Minority' END AS category
  FROM prof
),
fc AS (
  SELECT item_id, cluster, category,
         CASE WHEN category = 'Majority' THEN ceil(0.4::DOUBLE * S[1]::DOUBLE + 0.8::DOUBLE * (CASE WHEN S[2] <> 0 OR S[3] <> 0 OR S[4] <> 0 OR S[5] <> 0 OR S[6] <> 0 OR S[7] <> 0 THEN (S[2] + S[3] + S[4] + S[5] + S[6] + S[7])::DOUBLE / 6.0 ELSE S[1]::DOUBLE END) + 0.8::DOUBLE * ((5 * S[1] + 3 * S[2] + S[3] - S[4] - 3 * S[5] - 5 * S[6])::DOUBLE / 35.0) + 0.8::DOUBLE * S[12]::DOUBLE + 0.5::DOUBLE * ((0.99::DOUBLE * S[1]::DOUBLE + 0.01::DOUBLE * (0.99::DOUBLE * S[2]::DOUBLE + 0.01::DOUBLE * (0.99::DOUBLE * S[3]::DOUBLE + 0.01::DOUBLE * (0.99::DOUBLE * S[4]::DOUBLE + 0.01::DOUBLE * (0.99::DOUBLE * S[5]::DOUBLE + 0.01::DOUBLE * (0.99::DOUBLE * S[6]::DOUBLE + 0.01::DOUBLE * (0.99::DOUBLE * S[7]::DOUBLE + 0.01::DOUBLE * (0.99::DOUBLE * S[8]::DOUBLE + 0.01::DOUBLE * (0.99::DOUBLE * S[9]::DOUBLE + 0.01::DOUBLE * (0.99::DOUBLE * S[10]::DOUBLE + 0.01::DOUBLE * (0.99::DOUBLE * S[11]::DOUBLE + 0.01::DOUBLE * S[12]::DOUBLE)))))))))))))::BIGINT ELSE greatest(4, (floor((33 * C[1] + 31 * C[2] + 29 * C[3] + 27 * C[4] + 25 * C[5] + 23 * C[6] + 21 * C[7] + 19 * C[8] + 17 * C[9] + 15 * C[10] + 13 * C[11] + 11 * C[12]) / 264.0) + CASE WHEN 2 * ((33 * C[1] + 31 * C[2] + 29 * C[3] + 27 * C[4] + 25 * C[5] + 23 * C[6] + 21 * C[7] + 19 * C[8] + 17 * C[9] + 15 * C[10] + 13 * C[11] + 11 * C[12]) - 264 * floor((33 * C[1] + 31 * C[2] + 29 * C[3] + 27 * C[4] + 25 * C[5] + 23 * C[6] + 21 * C[7] + 19 * C[8] + 17 * C[9] + 15 * C[10] + 13 * C[11] + 11 * C[12]) / 264.0)) > 264 THEN 1
          WHEN 2 * ((33 * C[1] + 31 * C[2] + 29 * C[3] + 27 * C[4] + 25 * C[5] + 23 * C[6] + 21 * C[7] + 19 * C[8] + 17 * C[9] + 15 * C[10] + 13 * C[11] + 11 * C[12]) - 264 * floor((33 * C[1] + 31 * C[2] + 29 * C[3] + 27 * C[4] + 25 * C[5] + 23 * C[6] + 21 * C[7] + 19 * C[8] + 17 * C[9] + 15 * C[10] + 13 * C[11] + 11 * C[12]) / 264.0)) = 264 THEN floor((33 * C[1] + 31 * C[2] + 29 * C[3] + 27 * C[4] + 25 * C[5] + 23 * C[6] + 21 * C[7] + 19 * C[8] + 17 * C[9] + 15 * C[10] + 13 * C[11] + 11 * C[12]) / 264.0) % 2 ELSE 0 END))::BIGINT END AS predicted_demand,
         last_order_date, days_since_last_order, days_since_last_order > 90 AS is_old_order
  FROM seg
),
monthly AS (
  SELECT * FROM fc WHERE days_since_last_order < 50 AND predicted_demand > 0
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
),
wrev AS (
  SELECT item_id, cluster, regexp_replace(warehouse_id, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS warehouse_id, CAST(coalesce(sum(sales), 0) AS DECIMAL(38,2)) AS revenue
  FROM combined WHERE item_id IS NOT NULL AND warehouse_id IS NOT NULL GROUP BY 1, 2, 3
),
top AS (
  SELECT item_id, cluster, string_agg(warehouse_id, ', ' ORDER BY revenue DESC, warehouse_id) AS top_warehouses
  FROM (SELECT *, row_number() OVER (PARTITION BY item_id, cluster ORDER BY revenue DESC, warehouse_id) AS rk FROM wrev)
  WHERE rk <= 3 GROUP BY 1, 2
),
plan AS (
  SELECT m.item_id, m.cluster, m.category, t.top_warehouses, (m.predicted_demand * 1)::BIGINT AS predicted_demand,
         m.last_order_date, m.days_since_last_order, m.is_old_order,
         coalesce(s.stock_available, 0)::BIGINT AS stock_available,
         greatest(0, m.predicted_demand * 1 - coalesce(s.stock_available, 0))::BIGINT AS stock_to_send
  FROM monthly m LEFT JOIN stock s ON m.item_id = s.item_id AND m.cluster = s.cluster
  LEFT JOIN top t ON m.item_id = t.item_id AND m.cluster = t.cluster
),
stored AS (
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
SELECT report, field, value, row_number() OVER (PARTITION BY report, field ORDER BY value COLLATE "binary")::BIGINT AS position FROM (
  SELECT DISTINCT 'plan' AS report, 'item_id' AS field, item_id AS value FROM plan WHERE item_id IS NOT NULL
  UNION SELECT 'plan', 'cluster', cluster FROM plan WHERE cluster IS NOT NULL
  UNION SELECT 'inventory', 'item_id', item_id FROM updated WHERE item_id IS NOT NULL
  UNION SELECT 'inventory', 'warehouse_id', warehouse_id FROM updated WHERE warehouse_id IS NOT NULL)
