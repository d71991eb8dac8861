WITH r AS (SELECT tenant_id, count(*) AS rows FROM messages GROUP BY tenant_id),
d AS (SELECT DISTINCT * FROM messages)
SELECT r.tenant_id, r.rows,
  count(DISTINCT d.message_id) AS distinct_ids,
  count(DISTINCT d.message_id) FILTER (WHERE d.lead_id IS NULL) AS null_lead,
  count(DISTINCT d.message_id) FILTER (WHERE d.content IS NULL OR trim(d.content, ' ') = '') AS blank_content,
  count(DISTINCT d.message_id) FILTER (WHERE d.sent_at IS NULL) AS null_sent,
  count(DISTINCT d.message_id) FILTER (WHERE d.sent_at IS NULL AND d.created_at IS NULL) AS no_time,
  count(DISTINCT d.message_id) FILTER (WHERE d.created_at > d.sent_at + INTERVAL 3600 SECOND) AS late,
  count(DISTINCT d.message_id) FILTER (WHERE d.sender_type IS NULL OR d.sender_type NOT IN ('bot', 'lead', 'agent')) AS odd_sender
FROM r JOIN d USING (tenant_id) GROUP BY r.tenant_id, r.rows
