-- Staged root causes: the four columns unchanged.
SELECT autoqa_rating_id, category, "count", root_cause FROM autoqa_root_causes
