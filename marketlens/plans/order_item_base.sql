-- In-scope items of in-window home-country orders with the exchange flag (window end 2025-06-30).
SELECT o.customer_id, o.order_id, i.item_id, CAST(o.created_at AS DATE) AS order_date, o.order_type,
       i.net_revenue, i.gross_revenue,
       CAST(CASE WHEN o.order_id IN (SELECT exchange_order_id FROM order_returns WHERE exchange_order_id IS NOT NULL)
                 THEN 1 ELSE 0 END AS INTEGER) AS exchange_flag
FROM retail_orders o JOIN order_items i ON o.order_id = i.order_id
WHERE CAST(o.created_at AS DATE) > DATE '2023-12-30' AND CAST(o.created_at AS DATE) <= DATE '2025-06-30'
  AND o.order_type IS NOT NULL
  AND o.order_type NOT IN ('bulk_franchise', 'marketplace', 'trial_followup', 'home_trial', 'trial_service',
                           'wholesale', 'franchise_counter', 'shop_in_shop', 'service_visit')
  AND o.inventory_status IS NOT NULL AND lower(o.inventory_status) <> 'pre'
  AND o.include_flag = 1 AND o.country = 'IN' AND i.classification <> 'loyalty_service'
