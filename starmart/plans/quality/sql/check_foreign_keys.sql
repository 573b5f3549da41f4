SELECT invoice_id, column_name, member_id AS missing_id
FROM $fact_member_ids ANTI JOIN $dimension_members USING (column_name, member_id)
