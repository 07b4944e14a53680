-- history_count
SELECT COUNT(*) AS rows, COUNT(*) FILTER (WHERE status = 'OK') AS ok_rows FROM price_history
