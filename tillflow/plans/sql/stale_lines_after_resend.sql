-- Silver lines absent from their sale's latest accepted delivery (a resend with fewer lines).
accepted_lines AS (
    SELECT * FROM sale_line_batches
    WHERE _batch_id IN (SELECT _batch_id FROM line_checks WHERE null_keys = 0 AND repeated_keys = 0)
),
latest AS (
    SELECT sale_id, arg_max(_batch_id, struct_pack(l := batch_label, b := _batch_id)) AS latest_batch_id
    FROM accepted_lines GROUP BY sale_id
),
in_latest AS (
    SELECT a.sale_id, a.line_no FROM accepted_lines a JOIN latest t
    ON a.sale_id = t.sale_id AND a._batch_id = t.latest_batch_id
)
SELECT l.sale_id, l.line_no, l._batch_id, t.latest_batch_id
FROM lines l JOIN latest t ON l.sale_id = t.sale_id
WHERE NOT EXISTS (SELECT 1 FROM in_latest i WHERE i.sale_id = l.sale_id AND i.line_no = l.line_no)
