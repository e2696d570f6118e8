-- combine_sales: expected result in DuckDB SQL over the input tables (views named after the tables).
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
)
SELECT ship_date, item_id, quantity, product_amount, warehouse_id, postal_code, cluster, sales FROM combined
