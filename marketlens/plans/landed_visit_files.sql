-- Current load of each landed visit file and its superseded lines.
WITH loads AS (
  SELECT file_name, loaded_at, count(*) AS lines, min(brand) AS brand, min(channel) AS channel
  FROM hotel_visits GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY loaded_at DESC) AS rn,
         count(*) OVER (PARTITION BY file_name) AS loads, sum(lines) OVER (PARTITION BY file_name) AS total
  FROM loads
)
SELECT file_name, CAST(strptime(regexp_extract(file_name, '(\d{8})', 1), '%Y%m%d') AS DATE) AS file_day,
       brand, channel, loaded_at, CAST(lines AS BIGINT) AS lines, CAST(loads AS BIGINT) AS loads,
       CAST(total - lines AS BIGINT) AS superseded_lines
FROM ranked WHERE rn = 1
