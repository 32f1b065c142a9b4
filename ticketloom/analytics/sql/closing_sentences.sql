-- A note that is nothing but marks keeps one row, with an empty remedy.
WITH closing AS (
    FROM (SELECT DISTINCT * FROM closing_notes)
    WHERE trim(note, {{white_space}}) != ''
    QUALIFY note_id = max(note_id) OVER (PARTITION BY ticket_id)
), sentences AS (
    SELECT *, unnest(regexp_split_to_array(note, '[.!?]([' || {{white_space}} || ']|$)|\n')) AS said FROM closing
)
SELECT DISTINCT
    ticket_id, written_at, lower(trim(regexp_replace(said, '[' || {{white_space}} || ']+', ' ', 'g'), ' ')) AS remedy
FROM sentences
