-- Every available endpoint of every housing dataset, at every working base URL.
WITH answers AS (
    SELECT *, regexp_replace(payload, ':\s*NaN\s*([,}])', ':null\1', 'g') AS document
    FROM stat_responses
    WHERE endpoint = 'catalog' AND status = 200
),
entries AS (
    SELECT response_id, unnest(items) AS record, generate_subscripts(items, 1) AS record_no
    FROM (SELECT *, if(json_valid(document), document, NULL)::JSON -> '$.value[*]' AS items FROM answers)
),
records AS (SELECT * FROM entries WHERE json_type(record) = 'OBJECT'),
first_entries AS (
    SELECT record ->> 'name' AS dataset_id, record ->> 'title' AS title, *
    FROM records
    WHERE dataset_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dataset_id ORDER BY response_id, record_no) = 1
),
housing AS (
    SELECT *
    FROM first_entries
    WHERE regexp_matches(
        lower(concat(dataset_id, ' ', title, ' ', record ->> 'description')),
        'huis|woning|house|price|verkoop|vastgoed|real estate|koop|woningmarkt|prijzen|transacties|bouw'
    )
),
available AS (
    SELECT DISTINCT dataset_id, endpoint
    FROM stat_responses
    WHERE status = 200
        AND endpoint IN ('TypedDataSet', 'DataProperties', 'CategoryGroups', 'UntypedDataSet', 'Dimensions')
        AND dataset_id IN (SELECT dataset_id FROM stat_responses WHERE status = 200 AND endpoint = 'metadata')
),
located AS (
    SELECT unnest((SELECT list(DISTINCT base_url) FROM answers)) AS base_url, dataset_id, endpoint, title
    FROM housing JOIN available USING (dataset_id)
)
SELECT base_url, dataset_id, endpoint, concat_ws('/', base_url, dataset_id, endpoint) AS url, title AS dataset_title
FROM located
