SELECT customer_id, validation_errors, validated_at AS flagged_at
FROM {{customer_validation}}
WHERE validation_status = 'REJECT'
