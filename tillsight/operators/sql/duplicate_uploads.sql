WITH u AS (
    SELECT upload_id, any_value(file_name) AS file_name, any_value(uploaded_at) AS uploaded_at,
           list(line ORDER BY line_no) AS content, list(line_no ORDER BY line_no) AS numbers
    FROM upload_lines
    GROUP BY upload_id
),
r AS (
    SELECT *, first(upload_id ORDER BY uploaded_at, upload_id)
                  OVER (PARTITION BY file_name, content, numbers) AS original_upload_id
    FROM u
)
SELECT upload_id, original_upload_id, file_name
FROM r
WHERE upload_id <> original_upload_id
