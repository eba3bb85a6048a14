-- Behaviour flags per customer.
WITH base AS (
  SELECT o.customer_id, o.order_id, i.item_id, CAST(o.created_at AS DATE) AS order_date, o.order_type,
         o.cancel_type, i.net_revenue, i.gross_revenue, i.discount,
         CASE WHEN o.order_id IN (SELECT exchange_order_id FROM order_returns WHERE exchange_order_id IS NOT NULL)
              THEN 1 ELSE 0 END AS exchange_flag
  FROM retail_orders o JOIN order_items i ON o.order_id = i.order_id
  WHERE CAST(o.created_at AS DATE) > DATE '2023-12-30' AND CAST(o.created_at AS DATE) <= DATE '2025-06-30'
    AND o.order_type IS NOT NULL
    AND o.order_type NOT IN ('bulk_franchise', 'marketplace', 'trial_followup', 'home_trial', 'trial_service',
                             'wholesale', 'franchise_counter', 'shop_in_shop', 'service_visit')
    AND o.inventory_status IS NOT NULL AND lower(o.inventory_status) <> 'pre'
    AND o.include_flag = 1 AND o.country = 'IN' AND i.classification <> 'loyalty_service'
), reg AS (SELECT * FROM base WHERE exchange_flag = 0 AND customer_id IS NOT NULL), lr AS (
  SELECT * FROM (
    SELECT r.*, o.cancel_type, o.net_revenue AS order_net, o.order_id AS o_id,
           row_number() OVER (PARTITION BY r.item_id ORDER BY r.created_at DESC, r.status, r.return_id, r.order_id,
                                 r.inventory_type NULLS FIRST) AS rn
    FROM order_returns r LEFT JOIN retail_orders o ON r.order_id = o.order_id
    WHERE r.classification <> 'prescription_lens'
      AND r.status NOT IN ('return_rejected', 'customer_cancelled', 'cancelled', 'rejected_handover_pending')
      AND (o.order_type IS NULL OR o.order_type NOT IN ('bulk_franchise', 'marketplace', 'trial_followup',
           'home_trial', 'trial_service', 'wholesale', 'franchise_counter', 'shop_in_shop', 'service_visit')))
  WHERE rn = 1
), ret AS (
  SELECT order_id, item_id AS return_item_id,
         CASE WHEN o_id IS NULL THEN NULL WHEN cancel_type = 'cancel' THEN 0 ELSE order_net END AS refund_amount,
         CASE WHEN lower(inventory_type) LIKE '%bad%' THEN 'Bad Inventory'
              WHEN lower(inventory_type) LIKE '%good%' THEN 'Good Inventory' ELSE 'other' END AS qc_status
  FROM lr WHERE cancel_type IS NULL OR cancel_type <> 'cancel'
), rs AS (
  SELECT b.customer_id,
         CAST(count(DISTINCT b.item_id) FILTER (WHERE b.exchange_flag = 0) AS BIGINT) AS returned_items,
         CAST(sum(r.refund_amount) FILTER (WHERE b.exchange_flag = 0) AS DECIMAL(28,2)) AS refund_amount,
         CAST(count(DISTINCT b.item_id) FILTER (WHERE b.exchange_flag = 0 AND r.qc_status = 'Bad Inventory') AS BIGINT) AS qc_fail_items,
         CAST(count(DISTINCT b.item_id) FILTER (WHERE b.exchange_flag = 0 AND r.refund_amount > 0) AS BIGINT) AS refunded_items,
         CAST(count(DISTINCT b.item_id) AS BIGINT) AS returned_items_all,
         CAST(count(DISTINCT b.item_id) FILTER (WHERE r.qc_status = 'Bad Inventory') AS BIGINT) AS qc_fail_items_all,
         CAST(count(DISTINCT b.item_id) FILTER (WHERE r.refund_amount > 0) AS BIGINT) AS refunded_items_all
  FROM base b JOIN ret r ON b.order_id = r.order_id AND b.item_id = r.return_item_id
  WHERE b.customer_id IS NOT NULL GROUP BY 1
), cs AS (
  SELECT customer_id, CAST(count(DISTINCT order_id) AS BIGINT) AS cancelled_orders, CAST(count(*) AS BIGINT) AS cancelled_items,
         CAST(sum(net_revenue) AS DECIMAL(28,2)) AS cancelled_net, CAST(sum(gross_revenue) AS DECIMAL(28,2)) AS cancelled_gross
  FROM reg WHERE cancel_type = 'cancel'
    AND order_id NOT IN (SELECT order_id FROM order_items WHERE classification = 'loyalty_service')
  GROUP BY 1
), ds AS (
  SELECT customer_id,
         CAST(sum(discount.grand_total + discount.shipping + discount.tax - discount.total_after_discount) AS DECIMAL(28,2)) AS net_discount,
         CAST(sum(discount.bogo) AS DECIMAL(28,2)) AS bogo, CAST(sum(discount.store_credit) AS DECIMAL(28,2)) AS store_credit,
         CAST(sum(discount.voucher) AS DECIMAL(28,2)) AS voucher, CAST(sum(discount.wallet) AS DECIMAL(28,2)) AS wallet,
         CAST(sum(discount.wallet_plus) AS DECIMAL(28,2)) AS wallet_plus, CAST(sum(discount.automatic) AS DECIMAL(28,2)) AS automatic
  FROM reg WHERE discount IS NOT NULL GROUP BY 1
), es AS (
  SELECT customer_id, CAST(count(DISTINCT item_id) AS BIGINT) AS exchanged_items FROM reg
  WHERE (order_id, item_id) IN (SELECT (order_id, item_id) FROM order_returns WHERE exchange_order_id IS NOT NULL)
  GROUP BY 1
), loc AS (
  SELECT customer_id, city, location_type FROM (
    SELECT o.customer_id, coalesce(s.city, p.city) AS city,
           CASE WHEN coalesce(s.metropolitan, p.metropolitan) = 'Yes' THEN 'Metro' ELSE 'Non-Metro' END AS location_type,
           row_number() OVER (PARTITION BY o.customer_id ORDER BY o.created_at DESC, o.order_id, p.store_id NULLS FIRST) AS rn
    FROM retail_orders o
    LEFT JOIN stores s ON o.store_id = s.store_id
    LEFT JOIN stores p ON o.postal_code = p.postal_code
    WHERE CAST(o.created_at AS DATE) > DATE '2023-12-30' AND CAST(o.created_at AS DATE) <= DATE '2025-06-30'
      AND o.customer_id IS NOT NULL AND coalesce(s.city, p.city) IS NOT NULL)
  WHERE rn = 1
), a AS (
  SELECT s.order_id, unnest(s.csat, recursive := true) FROM service_cases s WHERE s.order_id IS NOT NULL AND s.csat IS NOT NULL
), ans AS (
  SELECT o.customer_id, a.answer, a.responded_at, lower(a.answer) AS low
  FROM a JOIN retail_orders o ON a.order_id = o.order_id
  WHERE o.customer_id IS NOT NULL AND lower(a.answer) IN ('yes', 'no')
), o AS (
  SELECT order_id, customer_id, created_at,
         list_filter(survey_answers, lambda a: a.score IS NOT NULL AND a.source = 'primary') AS p,
         list_filter(survey_answers, lambda a: a.score IS NOT NULL AND a.source = 'secondary') AS s
  FROM retail_orders
  WHERE CAST(created_at AS DATE) > DATE '2023-12-30' AND CAST(created_at AS DATE) <= DATE '2025-06-30'
    AND (cancel_type IS NULL OR cancel_type <> 'cancel')
), c AS (
  SELECT order_id, customer_id, created_at, CASE WHEN len(p) > 0 THEN p ELSE s END AS ch FROM o
), sc AS (
  SELECT order_id, customer_id, created_at, ch, list_max(list_transform(ch, lambda a: a.score)) AS nps_score
  FROM c WHERE len(ch) > 0
), n AS (
  SELECT order_id, customer_id, CAST(nps_score AS INTEGER) AS nps_score,
         list_max(list_transform(list_filter(ch, lambda a: a.score = nps_score), lambda a: a.responded_on)) AS response_date,
         CASE WHEN nps_score BETWEEN 0 AND 6 THEN 'Detractor' WHEN nps_score BETWEEN 7 AND 8 THEN 'Passive'
              WHEN nps_score BETWEEN 9 AND 10 THEN 'Promoter' END AS nps_class, created_at
  FROM sc
),
per_order AS (SELECT order_id, sum(touches) AS t FROM service_cases WHERE order_id IS NOT NULL GROUP BY 1),
per_cust AS (SELECT customer_id, sum(touches) AS t FROM service_cases WHERE customer_id IS NOT NULL GROUP BY 1),
by_orders AS (SELECT r.customer_id, sum(p.t) AS t FROM reg r LEFT JOIN per_order p ON r.order_id = p.order_id GROUP BY 1),
tc AS (SELECT b.customer_id, CAST(coalesce(b.t, c.t) AS BIGINT) AS ticket_contacts
       FROM by_orders b LEFT JOIN per_cust c ON b.customer_id = c.customer_id),
mc AS (SELECT customer_id, CAST(round(CAST(count(*) FILTER (WHERE low = 'yes') AS DECIMAL(38,10)) / count(*), 4) AS DOUBLE) AS avg_csat
       FROM ans GROUP BY 1),
ln AS (SELECT customer_id, nps_score AS recent_nps FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY response_date DESC NULLS LAST, created_at DESC, order_id DESC) AS rn
  FROM n WHERE customer_id IS NOT NULL
    AND order_id NOT IN (SELECT exchange_order_id FROM order_returns WHERE exchange_order_id IS NOT NULL)
    AND order_id NOT IN (SELECT order_id FROM order_items WHERE classification = 'loyalty_service')) WHERE rn = 1),
os AS (
  SELECT customer_id, max(order_date) AS last_order_date, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
         CAST(count(DISTINCT order_id) FILTER (WHERE order_type = 'online') AS BIGINT) AS online_orders,
         CAST(count(DISTINCT order_id) FILTER (WHERE order_type <> 'online') AS BIGINT) AS offline_orders,
         CAST(sum(net_revenue) AS DECIMAL(28,2)) AS net_sales, CAST(sum(gross_revenue) AS DECIMAL(28,2)) AS gross_sales,
         CAST(count(*) AS BIGINT) AS items
  FROM reg GROUP BY 1),
c360 AS (
  SELECT os.*, tc.ticket_contacts, mc.avg_csat, ln.recent_nps,
         rs.returned_items, rs.refund_amount, rs.qc_fail_items, rs.refunded_items, rs.returned_items_all,
         rs.qc_fail_items_all, rs.refunded_items_all, cs.cancelled_orders, cs.cancelled_items, cs.cancelled_net,
         cs.cancelled_gross, ds.net_discount, ds.bogo, ds.store_credit, ds.voucher, ds.wallet, ds.wallet_plus,
         ds.automatic, es.exchanged_items, loc.city, loc.location_type
  FROM os LEFT JOIN tc USING (customer_id) LEFT JOIN mc USING (customer_id) LEFT JOIN ln USING (customer_id)
  LEFT JOIN rs USING (customer_id) LEFT JOIN cs USING (customer_id) LEFT JOIN ds USING (customer_id)
  LEFT JOIN es USING (customer_id) LEFT JOIN loc USING (customer_id))
SELECT customer_id,
       CASE WHEN recent_nps IS NULL THEN 'Unknown' WHEN recent_nps >= 9 THEN 'Promoter' WHEN recent_nps >= 7 THEN 'Passive' ELSE 'Detractor' END AS nps_class,
       CASE WHEN orders <> 1 THEN 1 ELSE 0 END AS repeat_flag,
       CASE WHEN online_orders > 0 THEN 1 ELSE 0 END AS online_flag,
       CASE WHEN recent_nps IS NOT NULL AND recent_nps < 7 THEN 'Detractor' ELSE 'Non-Detractor' END AS detractor_flag,
       coalesce(location_type, 'Non-Metro') AS location_type,
       coalesce(avg_csat, 0.0) AS satisfaction
FROM c360
