SELECT min(coalesce(sent_at, created_at)) AS t0 FROM messages
WHERE lead_id IS NOT NULL AND origin ILIKE '%ctwa%'
