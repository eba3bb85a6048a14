-- Per-customer returned, refunded and QC-failed items.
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
)
SELECT * FROM rs
