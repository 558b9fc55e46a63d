-- Each unit with each of its events of the first 24 hours, or with nulls if it has none.
SELECT units.user_id, variant, assigned_at, step, revenue, ts
FROM (${ab_clean_assignments}) units
LEFT JOIN (SELECT DISTINCT * FROM site_events) events
  ON events.user_id = units.user_id AND ts >= assigned_at AND ts < assigned_at + INTERVAL 24 HOUR
WHERE variant IN ('control', 'treatment')
