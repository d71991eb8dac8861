WITH c AS (
  SELECT DISTINCT tenant_id, lead_id, sent_at::DATE AS day FROM messages
  WHERE lead_id IS NOT NULL AND sent_at IS NOT NULL AND trim(content, ' ') <> ''
), span AS (
  SELECT tenant_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
  FROM c GROUP BY tenant_id
)
SELECT s.tenant_id, s.day, count(DISTINCT c.lead_id) AS leads
FROM span s LEFT JOIN c ON c.tenant_id = s.tenant_id AND c.day BETWEEN s.day - 29 AND s.day
GROUP BY s.tenant_id, s.day
