-- Each product's current price run with its mean trend, forecast and units.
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
), moving AS (
  SELECT product_id, ds, y,
         AVG(y) OVER (PARTITION BY product_id ORDER BY ds ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS yhat
  FROM calendar
), baseline AS (
  SELECT u.product_id, u.order_date, u.price, u.units, m.yhat AS trend, m.yhat
  FROM units u JOIN moving m ON m.product_id = u.product_id AND m.ds = u.order_date
), runs AS (
  SELECT product_id, order_date, price,
         CAST(1 + SUM(chg) OVER (PARTITION BY product_id ORDER BY order_date, price
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS run
  FROM (SELECT *, CASE WHEN LAG(price) OVER (PARTITION BY product_id ORDER BY order_date, price) IS NOT NULL
                        AND price <> LAG(price) OVER (PARTITION BY product_id ORDER BY order_date, price)
                       THEN 1 ELSE 0 END AS chg
        FROM units) t
), per_run AS (
  SELECT r.product_id, r.run, MAX(r.price) AS price, COUNT(*) AS rows,
         AVG(b.trend) AS mean_trend, AVG(b.yhat) AS mean_yhat, AVG(CAST(b.units AS DOUBLE)) AS mean_units
  FROM runs r JOIN baseline b
    ON b.product_id = r.product_id AND b.order_date = r.order_date AND b.price = r.price
  GROUP BY r.product_id, r.run
), last AS (
  SELECT product_id, MAX(run) AS l, arg_max(rows, run) AS l_rows FROM per_run GROUP BY product_id
)
SELECT p.* FROM per_run p JOIN last ON last.product_id = p.product_id
WHERE p.run = CASE WHEN last.l_rows > 10 THEN last.l WHEN last.l > 1 THEN last.l - 1 ELSE last.l END
