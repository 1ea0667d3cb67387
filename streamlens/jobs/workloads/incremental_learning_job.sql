WITH examples AS (
    SELECT event_id, event_type, value, ts::DATE AS day, epoch_us(ts) // 1000 AS ts_ms,
        sin(2 * pi() * (ts_ms % 86400000) / 86400000) AS s,
        cos(2 * pi() * (ts_ms % 86400000) / 86400000) AS c
    FROM events
    WHERE ts IS NOT NULL AND event_type IS NOT NULL
),
scatter AS (
    SELECT days.event_type, days.day, count(*) AS n, avg(s) AS mean_s, avg(c) AS mean_c, avg(value) AS mean_value,
        n * var_pop(s) + 1 AS ss, n * var_pop(c) + 1 AS cc, n * covar_pop(s, c) AS sc,
        n * covar_pop(s, value) AS sv, n * covar_pop(c, value) AS cv
    FROM (SELECT DISTINCT event_type, day FROM examples) AS days
    JOIN examples ON examples.event_type = days.event_type AND examples.day < days.day
    WHERE isfinite(value)
    GROUP BY days.event_type, days.day
)
SELECT event_id, event_type, ts_ms, value, coalesce(n, 0) AS trained_on,
    mean_value + ((s - mean_s) * (sv * cc - cv * sc) + (c - mean_c) * (cv * ss - sv * sc)) / (ss * cc - sc * sc)
        AS predicted
FROM examples LEFT JOIN scatter USING (event_type, day)
