SELECT m.* FROM messages m
WHERE m.tenant_id = 8 AND m.lead_id IS NOT NULL
  AND m.lead_id IN (SELECT lead_id FROM messages WHERE lead_id IS NOT NULL AND origin ILIKE '%ctwa%')
