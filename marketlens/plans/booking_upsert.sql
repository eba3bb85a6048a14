-- Current version of every booking.
SELECT booking_id, brand, hotel_id, hotel_name, booking_date, checkin, checkout, rooms, adults, bookings,
       room_nights, gmv, gross_revenue, selling_price, fee, wallet_amount, pay_mode, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY ingested_at DESC) AS rn FROM hotel_bookings)
WHERE rn = 1
