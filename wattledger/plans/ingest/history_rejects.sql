-- uses: history_lines
SELECT line_no, feed, state_text, date_text, reason
FROM history_lines
WHERE reason IS NOT NULL
