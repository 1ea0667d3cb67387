WITH steps AS (
    SELECT user_id, lag(event_id) OVER in_order AS previous_id, event_id,
        lag(event_type) OVER in_order AS from_type, event_type AS to_type
    FROM (SELECT DISTINCT user_id, ts, event_id, event_type FROM events)
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY ts, event_id, event_type)
),
allowed (from_type, to_type) AS (
    VALUES ('signup', 'view'), ('view', 'view'), ('view', 'click'), ('click', 'view'), ('click', 'click'),
        ('click', 'purchase'), ('purchase', 'view'), ('error', 'view')
)
SELECT * FROM steps ANTI JOIN allowed USING (from_type, to_type) WHERE from_type IS NOT NULL
