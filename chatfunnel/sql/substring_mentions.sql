SELECT m.* FROM messages m
WHERE m.tenant_id = 8 AND m.lead_id IS NOT NULL AND trim(m.content, ' ') <> ''
  AND EXISTS (
    SELECT 1 FROM projects p
    WHERE p.tenant_id = 8 AND p.status = 1 AND p.deleted_at IS NULL AND trim(p.name, ' ') <> ''
      AND m.content ILIKE '%' || p.name || '%' ESCAPE '\')
