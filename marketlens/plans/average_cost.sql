-- Mean recent sale cost per candidate product over both cost ledgers.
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
), lines AS (
  SELECT product_id, unnest(cost_lines) AS l FROM products
  WHERE product_id IN (SELECT product_id FROM candidates)
)
SELECT product_id, AVG(l.cost)::DOUBLE AS avg_cost, COUNT(*) AS lines
FROM lines
WHERE l.ledger IN (1, 2) AND l.remark = 'sale' AND l.currency = 'INR'
  AND l.entry_date > DATE '2025-05-31' AND l.cost IS NOT NULL
GROUP BY product_id
