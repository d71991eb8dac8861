SELECT *, coalesce(sent_at, created_at) AS event_at FROM messages
WHERE coalesce(sent_at, created_at) IS NOT NULL
