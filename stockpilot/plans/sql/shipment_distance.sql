-- shipment_distance: expected result in DuckDB SQL over the input tables (views named after the tables).
WITH coords AS (
  SELECT postal_code, arg_max(p, line_no).lat AS lat, arg_max(p, line_no).lon AS lon
  FROM (SELECT postal_code, line_no, {'lat': lat, 'lon': lon} AS p FROM postal_points WHERE postal_code IS NOT NULL)
  GROUP BY postal_code
),
whpts AS (
  SELECT w.warehouse_id, w.priority, c.lat, c.lon FROM warehouses w LEFT JOIN coords c ON w.postal_code = c.postal_code
),
d_in AS (
  SELECT h.row_no, w.lat AS wlat, w.lon AS wlon, c.lat AS dlat, c.lon AS dlon
  FROM shipment_history h LEFT JOIN whpts w ON regexp_replace(h.warehouse_id, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = w.warehouse_id
  LEFT JOIN coords c ON h.postal_code = c.postal_code
),
dist_p AS (
  SELECT *, atan((1 - (1.0/298.257223563)) * tan(radians(dlat))) AS _b1, atan((1 - (1.0/298.257223563)) * tan(radians(wlat))) AS _b2,
         radians(dlon) AS _l1, radians(wlon) AS _l2
  FROM d_in
),
dist_q AS (
  SELECT *, pow(sin((_b2 - _b1) / 2), 2) + cos(_b1) * cos(_b2) * pow(sin((_l2 - _l1) / 2), 2) AS _hav,
         (_b1 + _b2) / 2 AS _P, (_b2 - _b1) / 2 AS _Q
  FROM dist_p
),
dist_r AS (
  SELECT *, 2 * asin(least(1.0, sqrt(_hav))) AS _sigma FROM dist_q
),
dist AS (
  SELECT * EXCLUDE (_b1, _b2, _l1, _l2, _hav, _P, _Q, _sigma),
    CASE WHEN _hav IS NULL THEN NULL
         WHEN _hav <= 0 THEN 0.0
         WHEN _hav >= 1 THEN 6378.137 * _sigma
         ELSE 6378.137 * (_sigma - (1.0/298.257223563) / 2 * (
              (_sigma - sin(_sigma)) * pow(sin(_P), 2) * pow(cos(_Q), 2) / (1 - _hav)
            + (_sigma + sin(_sigma)) * pow(cos(_P), 2) * pow(sin(_Q), 2) / _hav))
    END AS km
  FROM dist_r
)
SELECT row_no, km AS distance_km FROM dist
