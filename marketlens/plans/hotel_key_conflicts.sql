-- Brand ids carried by two or more hotel rows.
WITH dim AS (
  SELECT 'A' AS brand, hotel_id_a AS hotel_id, master_code FROM hotels WHERE hotel_id_a IS NOT NULL
  UNION ALL SELECT 'B', hotel_id_b, master_code FROM hotels WHERE hotel_id_b IS NOT NULL
)
SELECT brand, hotel_id, CAST(count(*) AS BIGINT) AS hotel_rows, list_sort(list(master_code)) AS master_codes
FROM dim GROUP BY 1, 2 HAVING count(*) >= 2
