SELECT table_name, member_id
FROM $dimension_members ANTI JOIN $fact_member_ids USING (column_name, member_id)
