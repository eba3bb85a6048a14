-- Seven-day P&L detail for as_of 2025-07-01.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY ingested_at DESC) AS rn
                 FROM hotel_bookings) WHERE rn = 1
), dim AS (
  SELECT 'A' AS brand, hotel_id_a AS hotel_id, * FROM hotels WHERE hotel_id_a IS NOT NULL
  UNION ALL
  SELECT 'B', hotel_id_b, * FROM hotels WHERE hotel_id_b IS NOT NULL
), rows AS (
  SELECT c.booking_date, c.brand, d.master_code, d.hotel_name, coalesce(d.city, 'NA') AS city,
         coalesce(d.star_rating, 0) AS star_rating, coalesce(d.city_tier, 'Tier 3') AS city_tier,
         coalesce(d.chain, '0') AS chain, d.cluster, d.price_bucket, d.segment, c.pay_mode,
         c.bookings, c.room_nights, c.gmv, c.gross_revenue, c.selling_price, c.fee, c.wallet_amount
  FROM cur c JOIN dim d ON c.brand = d.brand AND c.hotel_id = d.hotel_id
  WHERE c.booking_date BETWEEN DATE '2025-06-24' AND DATE '2025-06-30'
)
SELECT booking_date, brand, master_code, hotel_name, city, star_rating, city_tier, chain, cluster,
       price_bucket, segment, pay_mode,
       CAST(coalesce(sum(bookings), 0) AS BIGINT) AS bookings,
       CAST(coalesce(sum(room_nights), 0) AS BIGINT) AS room_nights,
       CAST(coalesce(sum(gmv), 0) AS DECIMAL(28,2)) AS gmv,
       CAST(coalesce(sum(gross_revenue), 0) AS DECIMAL(28,2)) AS gross_revenue,
       CAST(coalesce(sum(selling_price), 0) AS DECIMAL(28,2)) AS selling_price,
       CAST(coalesce(sum(fee), 0) AS DECIMAL(28,2)) AS fee,
       CAST(coalesce(sum(wallet_amount), 0) AS DECIMAL(28,2)) AS wallet_amount
FROM rows
WHERE master_code IS NOT NULL AND hotel_name IS NOT NULL AND cluster IS NOT NULL
  AND price_bucket IS NOT NULL AND segment IS NOT NULL AND pay_mode IS NOT NULL
GROUP BY ALL
