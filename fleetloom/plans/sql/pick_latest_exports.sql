-- Per feed, the newest eligible export (ties to the greater file id).
WITH patterns(feed, pattern) AS (
    VALUES ('ds', '(?i)\b(DS|Devis[ _-]?Service|Bon[ _-]?de[ _-]?(?:R[eé]paration))\b'),
           ('fleet', '(?i)YFACFLEETDS'),
           ('cb', '(?i)\b(YBONC|Bon[ _-]?de[ _-]?Commande|BC)\b'),
           ('cp', '(?i)\bCP\b'),
           ('parc', '(?i)\bPARC\b'),
           ('rl', '(?i)\bRL\b|\bREMPLACEMENT\b'),
           ('sin', '(?i)\bSIN\b')
),
eligible AS (
    SELECT f.*, p.feed FROM export_files f JOIN patterns p ON regexp_matches(f.name, p.pattern)
    WHERE lower(f.name) LIKE '%.xlsx'
      AND (f.mime_type IS NULL OR f.mime_type = 'application/vnd.openxmlformats-officedocument.spreadsheetml.sheet')
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY feed ORDER BY modified_time DESC, file_id DESC) AS rn FROM eligible
)
SELECT feed, file_id, name, modified_time, size_bytes = 0 AS empty_winner FROM ranked WHERE rn = 1
