SELECT file_format, month, category, count(*) AS line_count, sum(quantity)::BIGINT AS units, sum(net) AS net_revenue
FROM $product_lines, (VALUES ('parquet'), ('csv'), ('json')) formats(file_format)
GROUP BY ALL
