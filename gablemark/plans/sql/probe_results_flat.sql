-- One row per probe of a dataset at a base URL.
WITH reports AS (SELECT report_id, if(json_valid(report), report, NULL)::JSON AS document FROM probe_reports),
datasets AS (
    SELECT report_id, unnest(map_entries((document -> 'dataset_results')::MAP(VARCHAR, JSON))) AS dataset
    FROM reports
),
probes AS (
    SELECT report_id, dataset.key AS dataset_id, unnest(map_entries(dataset.value::MAP(VARCHAR, JSON))) AS probe
    FROM datasets
)
SELECT
    report_id, dataset_id,
    probe.key AS base_url,
    probe.value ->> 'status' AS status,
    if(json_type(probe.value -> 'status') LIKE '%INT', status, NULL)::INT AS status_code,
    coalesce((probe.value -> 'working')::VARCHAR = 'true', false) AS working,
    probe.value ->> 'content_type' AS content_type,
    probe.value ->> 'error' AS error,
    if(json_type(probe.value -> 'data_records') LIKE '%INT', probe.value ->> 'data_records', NULL)::BIGINT
        AS data_records,
    coalesce(working AND data_records > 0, false) AS is_usable
FROM probes
