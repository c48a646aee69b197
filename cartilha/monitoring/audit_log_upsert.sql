-- uses: distinct_attempts
SELECT * EXCLUDE (duration, is_latest) REPLACE (left(error_message, 1000) AS error_message)
FROM distinct_attempts WHERE is_latest
