-- clean_coordinates: expected result in DuckDB SQL over the input tables (views named after the tables).
WITH coords AS (
  SELECT postal_code, arg_max(p, line_no).lat AS lat, arg_max(p, line_no).lon AS lon
  FROM (SELECT postal_code, line_no, {'lat': lat, 'lon': lon} AS p FROM postal_points WHERE postal_code IS NOT NULL)
  GROUP BY postal_code
)
SELECT postal_code, lat, lon FROM coords
