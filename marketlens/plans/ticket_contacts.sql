-- Support contacts per customer through regular items' orders, else against the customer.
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
), reg AS (SELECT * FROM base WHERE exchange_flag = 0 AND customer_id IS NOT NULL),
per_order AS (SELECT order_id, sum(touches) AS t FROM service_cases WHERE order_id IS NOT NULL GROUP BY 1),
per_cust AS (SELECT customer_id, sum(touches) AS t FROM service_cases WHERE customer_id IS NOT NULL GROUP BY 1),
by_orders AS (SELECT r.customer_id, sum(p.t) AS t FROM reg r LEFT JOIN per_order p ON r.order_id = p.order_id GROUP BY 1)
SELECT b.customer_id, CAST(coalesce(b.t, c.t) AS BIGINT) AS ticket_contacts
FROM by_orders b LEFT JOIN per_cust c ON b.customer_id = c.customer_id
