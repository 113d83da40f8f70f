SELECT feed, file_name, line_text, malformed AS reason
FROM checked_lines WHERE malformed IS NOT NULL
UNION ALL
SELECT feed, file_name, line_text, fault FROM landed WHERE fault IS NOT NULL
