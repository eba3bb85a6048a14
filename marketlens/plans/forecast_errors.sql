-- Train and test errors of the moving-average forecast and of the naive baseline.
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
), moving AS (
  SELECT product_id, ds, y,
         AVG(y) OVER (PARTITION BY product_id ORDER BY ds ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS yhat
  FROM calendar
), model AS (
  SELECT h.product_id, h.split, CAST(h.y AS DOUBLE) AS y, greatest(m.yhat, 0.0) AS yhat
  FROM holdout h JOIN moving m ON m.product_id = h.product_id AND m.ds = h.ds
  WHERE h.y IS NOT NULL AND m.yhat IS NOT NULL
), naive AS (
  SELECT product_id, split, CAST(y AS DOUBLE) AS y, greatest(CAST(yhat AS DOUBLE), 0.0) AS yhat FROM (
    SELECT *, LAG(y) OVER (PARTITION BY product_id, split ORDER BY ds) AS yhat FROM holdout) t
  WHERE y IS NOT NULL AND yhat IS NOT NULL
), m AS (
  SELECT product_id, split, sqrt(AVG((yhat - y) ^ 2)) AS rmse,
         AVG(CASE WHEN y > 0 THEN abs(yhat - y) / y END) AS mape, AVG(y) AS mean_y
  FROM model GROUP BY product_id, split
), n AS (
  SELECT product_id, split, sqrt(AVG((yhat - y) ^ 2)) AS rmse, AVG(y) AS mean_y
  FROM naive GROUP BY product_id, split
), ids AS (SELECT product_id FROM m UNION SELECT product_id FROM n)
SELECT ids.product_id,
  mt.rmse AS train_rmse, mt.mape AS train_mape, CASE WHEN mt.mean_y <> 0 THEN mt.rmse / mt.mean_y END AS train_ratio,
  ms.rmse AS test_rmse, ms.mape AS test_mape, CASE WHEN ms.mean_y <> 0 THEN ms.rmse / ms.mean_y END AS test_ratio,
  nt.rmse AS naive_train_rmse, CASE WHEN nt.mean_y <> 0 THEN nt.rmse / nt.mean_y END AS naive_train_ratio,
  ns.rmse AS naive_test_rmse, CASE WHEN ns.mean_y <> 0 THEN ns.rmse / ns.mean_y END AS naive_test_ratio
FROM ids
LEFT JOIN m mt ON mt.product_id = ids.product_id AND mt.split = 'train'
LEFT JOIN m ms ON ms.product_id = ids.product_id AND ms.split = 'test'
LEFT JOIN n nt ON nt.product_id = ids.product_id AND nt.split = 'train'
LEFT JOIN n ns ON ns.product_id = ids.product_id AND ns.split = 'test'
