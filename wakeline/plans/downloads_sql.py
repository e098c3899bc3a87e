"""DuckDB SQL for the query in :mod:`wakeline.plans.downloads` that needs no decompression."""

RAW_DAY_LANDING = r"""
WITH configured AS (
    SELECT *, coalesce(if_exists, 'overwrite') AS mode,
           coalesce(run_date, coalesce(run_year, 2024) || '-01-01') AS text,
           CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') AND text > '0001'
                THEN TRY_CAST(text AS DATE) END AS asked,
           CASE WHEN mode IN ('overwrite', 'fail', 'skip') AND year(asked) = coalesce(run_year, year(asked))
                THEN asked END AS day
    FROM load_requests
), checked AS (
    SELECT request_id, r.source_id, day, mode,
           CASE WHEN day IS NULL THEN 'bad_config' WHEN file_name IS NULL THEN 'missing'
                WHEN octet_length(file_bytes) = 0 THEN 'empty'
                WHEN NOT ends_with(file_name, '.csv.zst') THEN 'bad_format' END AS refusal
    FROM configured r LEFT JOIN day_files USING (file_id)
), decided AS (
    SELECT *, CASE WHEN refusal IS NOT NULL THEN refusal
                   WHEN row_number() OVER (PARTITION BY source_id, day, refusal ORDER BY request_id) = 1 THEN 'landed'
                   WHEN mode = 'overwrite' THEN 'replaced' WHEN mode = 'fail' THEN 'failed'
                   ELSE 'skipped' END AS outcome
    FROM checked
)
SELECT request_id, source_id, day, 'raw/' || year(day) || '/ais-' || day || '.csv.zst' AS path, outcome,
       request_id IS NOT DISTINCT FROM
           max(request_id) FILTER (outcome IN ('landed', 'replaced')) OVER (PARTITION BY source_id, day) AS is_final
FROM decided
"""
