-- attach_top_warehouses: expected result in DuckDB SQL over the input tables (views named after the tables).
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
),
anchor AS (SELECT max(ship_date) AS L FROM shipment_history),
aged AS (
  SELECT *, date_diff('day', ship_date, (SELECT L FROM anchor)) AS age, coalesce(quantity, 0) AS q FROM sales WHERE item_id IS NOT NULL
),
prof AS (
  SELECT item_id, cluster, CAST(coalesce(sum(sales), 0) AS DECIMAL(38,2)) AS revenue,
         max(ship_date) AS last_order_date,
         date_diff('day', max(ship_date), (SELECT L FROM anchor))::BIGINT AS days_since_last_order,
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
wrev AS (
  SELECT item_id, cluster, regexp_replace(warehouse_id, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS warehouse_id, CAST(coalesce(sum(sales), 0) AS DECIMAL(38,2)) AS revenue
  FROM sales WHERE item_id IS NOT NULL AND warehouse_id IS NOT NULL GROUP BY 1, 2, 3
),
top AS (
  SELECT item_id, cluster, string_agg(warehouse_id, ', ' ORDER BY revenue DESC, warehouse_id) AS top_warehouses
  FROM (SELECT *, row_number() OVER (PARTITION BY item_id, cluster ORDER BY revenue DESC, warehouse_id) AS rk FROM wrev)
  WHERE rk <= 3 GROUP BY 1, 2
)
SELECT m.item_id, m.cluster, m.category, t.top_warehouses, m.predicted_demand FROM monthly m LEFT JOIN top t USING (item_id, cluster)
