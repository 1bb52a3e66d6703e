SELECT change_id, batch_id, change_op, enrollment_annualized_key, 'bad_op' AS reason
FROM enrollment_feed WHERE NOT coalesce(change_op IN ('U', 'I', 'D'), false)
