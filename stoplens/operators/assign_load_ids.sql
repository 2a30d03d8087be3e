-- Consecutive ids in load order.
SELECT row_number() OVER (ORDER BY file_time, source_file, line_no) AS load_id, source_file, line_no
FROM stop_log_raw
