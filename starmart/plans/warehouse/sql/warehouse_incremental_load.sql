SELECT *, false AS is_new FROM sales_fact
UNION ALL
SELECT *, true FROM $inserted_facts
