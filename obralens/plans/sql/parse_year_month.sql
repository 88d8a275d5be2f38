WITH t AS (SELECT src_line, trim(replace(PRIMER_DEVENGADO, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS PRIMER_DEVENGADO, trim(replace(ULTIMO_DEVENGADO, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS ULTIMO_DEVENGADO FROM inv_tracking) SELECT src_line, PRIMER_DEVENGADO, ULTIMO_DEVENGADO, CASE WHEN regexp_full_match(PRIMER_DEVENGADO, '[0-9]{4}(0[1-9]|1[0-2])') THEN make_date(CAST(substr(PRIMER_DEVENGADO,1,4) AS INT), CAST(substr(PRIMER_DEVENGADO,5,2) AS INT), 1) END AS FEC_PRIMER_DEVENGADO, CASE WHEN regexp_full_match(ULTIMO_DEVENGADO, '[0-9]{4}(0[1-9]|1[0-2])') THEN make_date(CAST(substr(ULTIMO_DEVENGADO,1,4) AS INT), CAST(substr(ULTIMO_DEVENGADO,5,2) AS INT), 1) END AS FEC_ULTIMO_DEVENGADO FROM t
