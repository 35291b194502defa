-- uses: requests
SELECT account, array_to_string(parts[1:slashes], '/') || '/' AS directory_path, (slashes - 1)::INT AS depth,
       count(*) AS requests,
       count(*) FILTER (category = 'read') AS reads,
       count(*) FILTER (category = 'write') AS writes,
       count(*) FILTER (category = 'delete') AS deletes,
       count(DISTINCT object_path) AS objects,
       sum(bytes_read)::BIGINT AS read_bytes
FROM (SELECT *, string_split(object_path, '/') AS parts, unnest(range(1, len(parts))) AS slashes FROM requests)
GROUP BY ALL
