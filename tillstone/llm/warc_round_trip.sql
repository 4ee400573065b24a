SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN is_revisit THEN first_page_id END AS refers_to
FROM (
    SELECT page_id,
           strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER same_html AS first_page_id,
           payload_bytes >= 100 AND row_number() OVER same_html > 1 AS is_revisit
    FROM pages
    WINDOW same_html AS (PARTITION BY html ORDER BY page_id NULLS LAST)
)
