-- Per-customer net discount and discount components over regular items.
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
), reg AS (SELECT * FROM base WHERE exchange_flag = 0 AND customer_id IS NOT NULL), ds AS (
  SELECT customer_id,
         CAST(sum(discount.grand_total + discount.shipping + discount.tax - discount.total_after_discount) AS DECIMAL(28,2)) AS net_discount,
         CAST(sum(discount.bogo) AS DECIMAL(28,2)) AS bogo, CAST(sum(discount.store_credit) AS DECIMAL(28,2)) AS store_credit,
         CAST(sum(discount.voucher) AS DECIMAL(28,2)) AS voucher, CAST(sum(discount.wallet) AS DECIMAL(28,2)) AS wallet,
         CAST(sum(discount.wallet_plus) AS DECIMAL(28,2)) AS wallet_plus, CAST(sum(discount.automatic) AS DECIMAL(28,2)) AS automatic
  FROM reg WHERE discount IS NOT NULL GROUP BY 1
)
SELECT * FROM ds
