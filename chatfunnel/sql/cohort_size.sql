SELECT count(DISTINCT lead_id) AS n FROM messages
WHERE lead_id IS NOT NULL AND origin ILIKE '%ctwa%' AND coalesce(sent_at, created_at) IS NOT NULL
