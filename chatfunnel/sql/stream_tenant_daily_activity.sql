SELECT tenant_id, sent_at::DATE AS day, count(DISTINCT message_id) AS messages,
  count(DISTINCT lead_id) AS leads,
  count(DISTINCT message_id) FILTER (WHERE lower(trim(sender_type, ' ')) = 'bot') AS bot_messages
FROM messages WHERE sent_at IS NOT NULL GROUP BY tenant_id, day
