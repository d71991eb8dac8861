WITH f AS (
  SELECT tenant_id, lead_id, min(coalesce(sent_at, created_at)) AS first_ad FROM messages
  WHERE lead_id IS NOT NULL AND origin ILIKE '%ctwa%' AND coalesce(sent_at, created_at) IS NOT NULL
  GROUP BY tenant_id, lead_id
)
SELECT tenant_id, first_ad::DATE AS day, count(*) AS new_leads FROM f GROUP BY tenant_id, day
