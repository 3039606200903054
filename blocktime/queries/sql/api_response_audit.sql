-- uses: response_documents
SELECT response_id, fetched_at, copies,
       CASE WHEN document IS NULL THEN 'malformed'
            WHEN json_type(document, '$.error') <> 'NULL' THEN 'error'
            WHEN json_array_length(document, '$.data') > 0 THEN 'ok'
            ELSE 'empty' END AS outcome,
       document ->> '$.error.code' AS error_code,
       (CASE WHEN outcome = 'ok' THEN json_array_length(document, '$.data') ELSE 0 END)::INT AS flight_count
FROM response_documents
