-- Rolling-origin backtest cutoffs per product.
WITH prices AS (
  SELECT DISTINCT product_id, snapshot_date AS item_day, price
  FROM price_history WHERE price IS NOT NULL
), items AS (
  SELECT order_id, product_id, classification, net_revenue, CAST(created_at AS DATE) AS item_day
  FROM order_items
  WHERE CAST(created_at AS DATE) BETWEEN DATE '2023-06-01' AND DATE '2025-06-30'
), eligible AS (
  SELECT i.product_id, i.item_day, i.net_revenue, p.price
  FROM items i
  JOIN retail_orders o ON o.order_id = i.order_id
  JOIN prices p ON p.product_id = i.product_id AND p.item_day = i.item_day
  WHERE i.classification = 'eyeframe' AND o.order_type IS NOT NULL
    AND o.order_type NOT IN ('bulk_franchise', 'marketplace', 'trial_followup', 'home_trial', 'trial_service', 'wholesale', 'franchise_counter', 'shop_in_shop', 'service_visit')
), per_product AS (
  SELECT product_id, COUNT(*) AS items, COUNT(DISTINCT price) AS distinct_prices,
         CAST(SUM(net_revenue) AS DECIMAL(28,2)) AS net_sales,
         COUNT(*) FILTER (WHERE item_day > DATE '2025-05-31') AS items_30d,
         CAST(SUM(net_revenue) FILTER (WHERE item_day > DATE '2025-05-31') AS DECIMAL(28,2)) AS sales_30d
  FROM eligible GROUP BY product_id
), candidates AS (
  SELECT pp.product_id, pr.range_type, pp.items, pp.distinct_prices, pp.net_sales, pp.items_30d,
         pp.sales_30d,
         CAST(pp.items AS DOUBLE) * 100.0 / (SELECT SUM(items) FROM per_product) AS volume_share,
         pp.items > 8800 AS forecast
  FROM per_product pp JOIN products pr ON pr.product_id = pp.product_id
  WHERE pp.distinct_prices IN (4, 5) AND pr.range_type IN ('Core', 'Continuity', 'Sizing')
), units AS (
  SELECT i.product_id, i.item_day AS order_date, p.price, COUNT(*) AS units
  FROM items i JOIN prices p ON p.product_id = i.product_id AND p.item_day = i.item_day
  WHERE i.product_id IN (SELECT product_id FROM candidates)
  GROUP BY i.product_id, i.item_day, p.price
), daily AS (
  SELECT product_id, order_date AS ds, SUM(units) AS y FROM units GROUP BY product_id, order_date
), span AS (
  SELECT product_id,
         CAST(unnest(generate_series(CAST(MIN(ds) AS TIMESTAMP), CAST(MAX(ds) AS TIMESTAMP),
                                     INTERVAL 1 DAY)) AS DATE) AS ds
  FROM daily GROUP BY product_id
), calendar AS (
  SELECT s.product_id, s.ds, CAST(d.y AS BIGINT) AS y
  FROM span s LEFT JOIN daily d ON d.product_id = s.product_id AND d.ds = s.ds
), holdout AS (
  SELECT product_id, ds, y,
         CASE WHEN row_number() OVER (PARTITION BY product_id ORDER BY ds DESC) <= 20
              THEN 'test' ELSE 'train' END AS split
  FROM calendar
), train AS (
  SELECT product_id, COUNT(*) AS n, MIN(ds) AS first_day, MAX(ds) AS last_day
  FROM holdout WHERE split = 'train' GROUP BY product_id
), fold_base AS (
  SELECT product_id, CAST(last_day - INTERVAL 20 DAY AS DATE) AS top,
         CAST(first_day + (CASE WHEN n >= 230 THEN 200 ELSE 150 END) * INTERVAL 1 DAY AS DATE) AS floor_day
  FROM train
), folds AS (
  SELECT product_id, CAST(i + 1 AS INTEGER) AS fold, CAST(top - i * 10 * INTERVAL 1 DAY AS DATE) AS cutoff
  FROM (SELECT product_id, top, floor_day, unnest(range(0, CAST(floor((top - floor_day) / 10) AS BIGINT) + 1)) AS i
        FROM fold_base WHERE top >= floor_day) f
)
SELECT product_id, fold, cutoff, CAST(cutoff + INTERVAL 1 DAY AS DATE) AS test_start,
       CAST(cutoff + INTERVAL 20 DAY AS DATE) AS test_end
FROM folds
