-- What worked in each readable investigation report.
WITH reports AS (SELECT report_id, if(json_valid(report), report, NULL)::JSON AS document FROM probe_reports),
datasets AS (
    SELECT report_id, unnest(map_entries((document -> 'dataset_results')::MAP(VARCHAR, JSON))) AS dataset
    FROM reports
),
probes AS (
    SELECT report_id, dataset.key AS dataset_id, unnest(map_entries(dataset.value::MAP(VARCHAR, JSON))) AS probe
    FROM datasets
),
working AS (
    SELECT
        report_id,
        count(DISTINCT dataset_id) AS reachable,
        count(*) FILTER (try_cast((probe.value -> 'data_records')::VARCHAR AS DOUBLE) > 0) AS with_data
    FROM probes
    WHERE (probe.value -> 'working')::VARCHAR = 'true'
    GROUP BY report_id
),
sections AS (
    SELECT *, coalesce(map_entries((document -> 'endpoint_results')::MAP(VARCHAR, JSON)), []) AS endpoints
    FROM reports
    WHERE json_type(document) = 'OBJECT'
)
SELECT
    report_id,
    list_sort([e.key FOR e IN endpoints IF json_extract(e.value, 'working')::VARCHAR = 'true']) AS working_endpoints,
    len(working_endpoints) AS total_working_endpoints,
    coalesce(len(json_keys(document, 'dataset_results')), 0) AS datasets_probed,
    coalesce(reachable, 0) AS datasets_reachable,
    coalesce(with_data, 0) AS total_working_datasets
FROM sections LEFT JOIN working USING (report_id)
