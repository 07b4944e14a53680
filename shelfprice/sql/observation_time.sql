-- observation_time
SELECT page_id,
       timezone('UTC', date_trunc('second', scraped_at)) AS observed_at,
       strftime(timezone('UTC', scraped_at), '%Y-%m-%dT%H:%M:%S') || '+00:00' AS iso_text,
       CAST(timezone('UTC', scraped_at) AS DATE) AS obs_date
FROM captured_pages
