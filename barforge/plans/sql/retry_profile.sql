SELECT attempt, count(*) AS attempts,
    count(*) FILTER (WHERE outcome = 'data') AS data,
    count(*) FILTER (WHERE outcome = 'empty') AS empty,
    count(*) FILTER (WHERE outcome = 'error') AS error
FROM feed_attempts GROUP BY attempt
