-- Lines first delivered more than 24 hours after the first line of their file.
WITH firsts AS (
    SELECT line_id, min(loaded_at) AS loaded_at, any_value(file_name) AS file_name,
           any_value(line_no) AS line_no
    FROM novel_lines GROUP BY line_id
),
starts AS (
    SELECT file_name, min(loaded_at) AS file_start FROM novel_lines GROUP BY file_name
)
SELECT line_id, file_name, line_no, loaded_at,
       (epoch_us(loaded_at) - epoch_us(file_start)) / 3600000000.0 AS delay_hours
FROM firsts JOIN starts USING (file_name)
WHERE epoch_us(loaded_at) - epoch_us(file_start) > 24 * 3600000000
