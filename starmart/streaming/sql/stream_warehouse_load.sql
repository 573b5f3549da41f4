SELECT * FROM $inserted_facts
