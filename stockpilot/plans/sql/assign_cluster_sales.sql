-- assign_cluster_sales: expected result in DuckDB SQL over the input tables (views named after the tables).
WITH cm_long AS (
  SELECT cluster, seq, member FROM (UNPIVOT cluster_map ON COLUMNS(* EXCLUDE (cluster, seq)) INTO NAME slot VALUE member)
  WHERE member IS NOT NULL
),
lookup AS (
  SELECT regexp_replace(member, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS warehouse_id, arg_max(regexp_replace(cluster, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), seq) AS cluster FROM cm_long GROUP BY 1
),
sales AS (
  SELECT h.* EXCLUDE (cluster), coalesce(l.cluster, 'Unknown') AS cluster
  FROM shipment_history h LEFT JOIN lookup l ON regexp_replace(h.warehouse_id, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = l.warehouse_id
)
SELECT row_no, cluster FROM sales
