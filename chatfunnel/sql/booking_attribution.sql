WITH marked AS (
  SELECT lead_id FROM blocked_leads
  UNION SELECT lead_id FROM lead_reviews WHERE is_real_lead = false
  UNION SELECT p.lead_id FROM prospects p JOIN phone_rules r
    ON (r.kind = 'exact' AND p.phone = r.rule) OR (r.kind = 'prefix' AND starts_with(p.phone, r.rule))
), b AS (
  SELECT DISTINCT appointment_id, lead_id, created_at FROM appointments a
  WHERE lead_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM marked m WHERE m.lead_id = a.lead_id)
), j AS (
  SELECT m.tenant_id, b.appointment_id, date_trunc('month', b.created_at)::DATE AS month, lower(trim(m.origin, ' ')) AS channel,
    row_number() OVER (PARTITION BY m.tenant_id, b.appointment_id ORDER BY coalesce(m.sent_at, m.created_at), m.message_id) AS up,
    row_number() OVER (PARTITION BY m.tenant_id, b.appointment_id
                       ORDER BY coalesce(m.sent_at, m.created_at) DESC, m.message_id DESC) AS down
  FROM b JOIN messages m ON m.lead_id = b.lead_id AND coalesce(m.sent_at, m.created_at) <= b.created_at
  WHERE trim(m.origin, ' ') <> '' AND lower(trim(m.sender_type, ' ')) IN ('lead', 'prospecto')
)
SELECT tenant_id, month, channel, count(*) FILTER (up = 1) AS first_touch, count(*) FILTER (down = 1) AS last_touch
FROM j WHERE up = 1 OR down = 1 GROUP BY ALL
