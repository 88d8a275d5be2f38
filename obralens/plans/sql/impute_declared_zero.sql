WITH a AS (SELECT src_line, trim(replace(TIENE_AVAN_FISICO, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS TIENE_AVAN_FISICO, trim(replace(AVANCE_FISICO, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS AVANCE_FISICO FROM inv_active)
SELECT src_line, TIENE_AVAN_FISICO, CASE WHEN TIENE_AVAN_FISICO = 'NO' AND AVANCE_FISICO IS NULL THEN '0.0' ELSE AVANCE_FISICO END AS AVANCE_FISICO FROM a
