-- report_labels
SELECT DISTINCT variant, pack, pack_count, container,
       ((CASE WHEN pack_count > 1 THEN CAST(pack_count AS VARCHAR) || '×' WHEN pack_count IS NOT NULL THEN '' END) || CASE WHEN (CASE WHEN pack_count > 1 THEN CAST(pack_count AS VARCHAR) || '×' WHEN pack_count IS NOT NULL THEN '' END) <> '' THEN ' ' ELSE '' END || pack || ' ' || container) AS format_label,
       (variant || ' ' || (CASE WHEN pack_count > 1 THEN CAST(pack_count AS VARCHAR) || '×' WHEN pack_count IS NOT NULL THEN '' END) || pack) AS series_label
FROM price_history WHERE status = 'OK'
