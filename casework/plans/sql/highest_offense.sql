-- Per row: highest charge type across the four slots.
SELECT document_id, highest_offense FROM prepared
