-- uses: requests, account_entries
SELECT share_name, account, count(*) AS requests, min(request_time) AS first_seen, max(request_time) AS last_seen
FROM requests ANTI JOIN account_entries USING (account)
GROUP BY ALL
