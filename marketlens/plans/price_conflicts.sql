-- Days of each product's snapshot span with a missing, conflicting or null price.
WITH per_day AS (
  SELECT product_id, snapshot_date, COUNT(*) AS rows,
         coalesce(list(DISTINCT price ORDER BY price) FILTER (WHERE price IS NOT NULL), []) AS prices
  FROM price_history GROUP BY product_id, snapshot_date
), span AS (
  SELECT product_id,
         CAST(unnest(generate_series(CAST(MIN(snapshot_date) AS TIMESTAMP), CAST(MAX(snapshot_date) AS TIMESTAMP),
                                     INTERVAL 1 DAY)) AS DATE) AS snapshot_date
  FROM price_history GROUP BY product_id
), tagged AS (
  SELECT s.product_id, s.snapshot_date,
         CASE WHEN d.rows IS NULL THEN 'missing'
              WHEN len(d.prices) >= 2 THEN 'conflict'
              WHEN len(d.prices) = 0 THEN 'null_price' END AS issue,
         coalesce(d.rows, 0) AS rows, coalesce(d.prices, []) AS prices
  FROM span s LEFT JOIN per_day d ON d.product_id = s.product_id AND d.snapshot_date = s.snapshot_date
)
SELECT product_id, snapshot_date, issue, CAST(rows AS BIGINT) AS rows, CAST(prices AS DECIMAL(18,2)[]) AS prices
FROM tagged WHERE issue IS NOT NULL
