SELECT DISTINCT lead_id FROM messages WHERE lead_id IS NOT NULL AND origin ILIKE '%ctwa%'
