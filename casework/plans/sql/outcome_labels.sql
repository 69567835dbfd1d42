-- Per row: success outcome and grouped disposition.
SELECT document_id, outcome, disposition FROM prepared
