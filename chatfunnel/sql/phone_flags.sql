WITH p AS (SELECT DISTINCT lead_id, phone FROM prospects WHERE lead_id IS NOT NULL),
hit AS (
  SELECT DISTINCT p.lead_id FROM p JOIN phone_rules r
    ON (r.kind = 'exact' AND p.phone = r.rule) OR (r.kind = 'prefix' AND starts_with(p.phone, r.rule))
)
SELECT p.lead_id,
       CASE WHEN p.lead_id IN (SELECT lead_id FROM hit) THEN true
            WHEN count(p.phone) > 0 THEN false END AS phone_blacklisted
FROM p GROUP BY p.lead_id
