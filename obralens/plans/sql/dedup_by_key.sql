WITH u AS (SELECT trim(replace(CODIGO_UNICO, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS CODIGO_UNICO, 'ACTIVE' AS LIFECYCLE, 0 AS r, src_line FROM inv_active
           UNION ALL SELECT trim(replace(CODIGO_UNICO, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))), 'CLOSED', 1, src_line FROM inv_closed),
     o AS (SELECT *, row_number() OVER (PARTITION BY CODIGO_UNICO ORDER BY r, src_line) AS rn FROM u)
SELECT CODIGO_UNICO, LIFECYCLE, src_line FROM o WHERE rn = 1
