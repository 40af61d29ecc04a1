WITH requests AS (
    SELECT *, list_distinct(list_filter(string_split(request_key, ','), lambda id: id <> '')) AS wanted,
           json_extract_string(answer, '$.items[*].id') AS returned
    FROM ${answered_requests}
    WHERE endpoint = 'videos' AND page_token IS NULL
)
SELECT request_key, attempts, len(wanted)::INT AS requested_videos, answer_call_id,
       CASE WHEN answer IS NOT NULL
            THEN len(list_filter(wanted, lambda id: list_contains(returned, id)))::INT END AS returned_videos,
       CASE WHEN answer IS NOT NULL THEN coalesce(array_to_string(
           list_sort(list_filter(wanted, lambda id: NOT list_contains(returned, id))), ','), '') END AS absent_ids
FROM requests
