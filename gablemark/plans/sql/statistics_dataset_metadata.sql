-- The tables in each dataset's latest metadata answer.
WITH latest AS (
    SELECT *, if(status = 200 AND json_valid(payload), payload, NULL)::JSON AS document
    FROM stat_responses
    WHERE endpoint = 'metadata' AND dataset_id IS NOT NULL
    QUALIFY response_id = max(response_id) OVER (PARTITION BY dataset_id)
)
SELECT
    dataset_id,
    if(json_type(document) = 'OBJECT', 'success', 'error') AS outcome,
    nullif(status, 200) AS error_code,
    if(outcome = 'success', coalesce(json_array_length(document, '$.value'), 0)::INT, NULL) AS table_count,
    if(outcome = 'success', [name FOR name IN (document ->> '$.value[*].name') IF name IS NOT NULL], NULL)
        AS table_names,
    collected_at
FROM latest
