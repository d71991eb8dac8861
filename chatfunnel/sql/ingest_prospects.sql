SELECT DISTINCT prospect_id, lead_id, CAST(phone AS VARCHAR) AS phone FROM prospects
