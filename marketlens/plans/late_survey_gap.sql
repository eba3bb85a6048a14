-- Valid answers received on or after the second day after the response day.
WITH r AS (SELECT DISTINCT ON (response_id) * FROM guest_surveys WHERE score BETWEEN 0 AND 10)
SELECT CAST(responded_at AS DATE) AS response_date, brand, CAST(count(*) AS BIGINT) AS responses,
       CAST(count(*) FILTER (WHERE received_at >= CAST(CAST(responded_at AS DATE) + INTERVAL 2 DAY AS TIMESTAMP)) AS BIGINT) AS late_responses,
       count(*) FILTER (WHERE received_at >= CAST(CAST(responded_at AS DATE) + INTERVAL 2 DAY AS TIMESTAMP)) / count(*) AS late_share
FROM r GROUP BY 1, 2
