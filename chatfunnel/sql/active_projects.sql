SELECT project_id, tenant_id, name FROM projects
WHERE tenant_id = 8 AND status = 1 AND deleted_at IS NULL AND trim(name, ' ') <> ''
