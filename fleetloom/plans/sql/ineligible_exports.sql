-- Listed files matching a feed pattern that the feed cannot load, with the reason.
WITH patterns(feed, pattern) AS (
    VALUES ('ds', '(?i)\b(DS|Devis[ _-]?Service|Bon[ _-]?de[ _-]?(?:R[eé]paration))\b'),
           ('fleet', '(?i)YFACFLEETDS'),
           ('cb', '(?i)\b(YBONC|Bon[ _-]?de[ _-]?Commande|BC)\b'),
           ('cp', '(?i)\bCP\b'),
           ('parc', '(?i)\bPARC\b'),
           ('rl', '(?i)\bRL\b|\bREMPLACEMENT\b'),
           ('sin', '(?i)\bSIN\b')
),
matched AS (
    SELECT f.*, p.feed FROM export_files f JOIN patterns p ON regexp_matches(f.name, p.pattern)
)
SELECT file_id, feed, name,
       CASE WHEN NOT lower(name) LIKE '%.xlsx' THEN 'extension'
            WHEN mime_type IS NOT NULL AND mime_type <> 'application/vnd.openxmlformats-officedocument.spreadsheetml.sheet' THEN 'mime'
            WHEN size_bytes = 0 THEN 'empty' END AS reason
FROM matched
WHERE NOT lower(name) LIKE '%.xlsx'
   OR (mime_type IS NOT NULL AND mime_type <> 'application/vnd.openxmlformats-officedocument.spreadsheetml.sheet')
   OR size_bytes = 0
