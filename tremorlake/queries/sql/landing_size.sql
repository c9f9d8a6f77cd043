SELECT request_day, count(*) AS files, sum(records)::BIGINT AS records, sum(length(body)) / 1024 AS size_kb,
       sum(strlen(body))::BIGINT AS size_bytes, max(landed_at) AS last_landed_at
FROM landed_files JOIN (SELECT object_key, max(record_no) AS records FROM landed_lines GROUP BY ALL) USING (object_key)
GROUP BY request_day
