WITH moments AS (
    FROM order_versions
    WHERE changed_at IS NOT NULL AND status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY update_id DESC NULLS LAST) = 1
), turns AS (
    FROM moments QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY id ORDER BY changed_at)
)
SELECT id AS order_id, (row_number() OVER life)::INT AS period_no, status, changed_at AS valid_from,
       lead(changed_at) OVER life AS valid_to
FROM turns
WINDOW life AS (PARTITION BY id ORDER BY changed_at)
