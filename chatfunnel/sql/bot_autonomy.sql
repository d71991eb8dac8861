WITH marked AS (
  SELECT lead_id FROM blocked_leads
  UNION SELECT lead_id FROM lead_reviews WHERE is_real_lead = false
  UNION SELECT p.lead_id FROM prospects p JOIN phone_rules r
    ON (r.kind = 'exact' AND p.phone = r.rule) OR (r.kind = 'prefix' AND starts_with(p.phone, r.rule))
), b AS (
  SELECT DISTINCT appointment_id, lead_id, created_at FROM appointments a
  WHERE lead_id IS NOT NULL AND source ILIKE '%assistant%'
    AND NOT EXISTS (SELECT 1 FROM marked m WHERE m.lead_id = a.lead_id)
), c AS (
  SELECT m.tenant_id, b.appointment_id, b.created_at,
    bool_or(coalesce(lower(trim(m.sender_type, ' ')) IN ('agent', 'asesor'), false)) AS assisted
  FROM b JOIN messages m ON m.lead_id = b.lead_id AND m.sent_at <= b.created_at
  GROUP BY ALL
)
SELECT tenant_id, date_trunc('month', created_at)::DATE AS month, count(*) AS bookings,
  count(*) FILTER (NOT assisted) AS alone, alone::DOUBLE / bookings AS share
FROM c GROUP BY tenant_id, month
