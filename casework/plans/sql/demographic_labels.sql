-- Per row: age at 2025-01-01 and grouped gender and race.
SELECT document_id, CAST(age AS INTEGER) AS age, gender, race FROM prepared
