WITH t0 AS (
  SELECT min(coalesce(sent_at, created_at)) AS t0 FROM messages
  WHERE lead_id IS NOT NULL AND origin ILIKE '%ctwa%'
), blocked AS (
  SELECT lead_id FROM blocked_leads
  UNION SELECT lead_id FROM lead_reviews WHERE is_real_lead = false
  UNION SELECT p.lead_id FROM prospects p JOIN phone_rules r
    ON (r.kind = 'exact' AND p.phone = r.rule) OR (r.kind = 'prefix' AND starts_with(p.phone, r.rule))
  WHERE p.lead_id IS NOT NULL
), windowed AS (
  SELECT m.* FROM messages m, t0
  WHERE m.tenant_id = 8 AND m.lead_id IS NOT NULL AND coalesce(m.sent_at, m.created_at) >= t0.t0
), bot_leads AS (
  SELECT DISTINCT lead_id FROM windowed
  WHERE trim(content, ' ') <> '' AND lower(trim(sender_type, ' ')) = 'bot'
), ad_leads AS (
  SELECT DISTINCT m.lead_id FROM messages m, t0
  WHERE m.lead_id IS NOT NULL AND m.origin ILIKE '%ctwa%' AND coalesce(m.sent_at, m.created_at) >= t0.t0
)
SELECT CAST(count(*) AS BIGINT) AS n FROM bot_leads b
WHERE b.lead_id IN (SELECT lead_id FROM ad_leads)
  AND b.lead_id NOT IN (SELECT lead_id FROM blocked WHERE lead_id IS NOT NULL)
