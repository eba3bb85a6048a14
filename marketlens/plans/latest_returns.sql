-- Latest valid return event per item, with refund and QC outcome.
WITH r AS (
  SELECT r.*, o.order_type AS otype, o.cancel_type, o.net_revenue AS order_net, o.order_id AS o_id
  FROM order_returns r LEFT JOIN retail_orders o ON r.order_id = o.order_id
  WHERE r.classification <> 'prescription_lens'
    AND r.status NOT IN ('return_rejected', 'customer_cancelled', 'cancelled', 'rejected_handover_pending')
    AND (o.order_type IS NULL OR o.order_type NOT IN ('bulk_franchise', 'marketplace', 'trial_followup',
         'home_trial', 'trial_service', 'wholesale', 'franchise_counter', 'shop_in_shop', 'service_visit'))
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY created_at DESC, status, return_id, order_id,
                                  inventory_type NULLS FIRST) AS rn
  FROM r
)
SELECT item_id, return_id, order_id,
       CASE WHEN cancel_type = 'cancel' THEN NULL ELSE item_id END AS return_item_id,
       CAST(CASE WHEN o_id IS NULL THEN NULL WHEN cancel_type = 'cancel' THEN 0 ELSE order_net END AS DECIMAL(18,2)) AS refund_amount,
       CASE WHEN lower(inventory_type) LIKE '%bad%' THEN 'Bad Inventory'
            WHEN lower(inventory_type) LIKE '%good%' THEN 'Good Inventory' ELSE 'other' END AS qc_status
FROM ranked WHERE rn = 1
