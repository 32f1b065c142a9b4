-- The column `body` without markup, emphasis marks, blank lines and padding.
trim(
    regexp_replace(
        regexp_replace(regexp_replace(body, '<[^>]+>', '', 'g'), '[*_]', '', 'g'),
        '\n[' || {{white_space}} || ']*\n', chr(10), 'g'
    ),
    {{white_space}}
)
