WITH a AS (SELECT src_line, trim(replace(FECHA_REGISTRO, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS FECHA_REGISTRO, trim(replace(FECHA_VIABILIDAD, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS FECHA_VIABILIDAD, trim(replace(FEC_INI_EJECUCION, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS FEC_INI_EJECUCION, trim(replace(FEC_FIN_EJECUCION, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS FEC_FIN_EJECUCION, trim(replace(FEC_INI_EJEC_FISICA, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS FEC_INI_EJEC_FISICA, trim(replace(FEC_FIN_EJEC_FISICA, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS FEC_FIN_EJEC_FISICA FROM inv_active), p AS (SELECT src_line, CASE WHEN regexp_full_match(FECHA_REGISTRO, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(FECHA_REGISTRO, '%Y-%m-%d %H:%M:%S') END AS FECHA_REGISTRO, CASE WHEN regexp_full_match(FECHA_VIABILIDAD, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(FECHA_VIABILIDAD, '%Y-%m-%d %H:%M:%S') END AS FECHA_VIABILIDAD, CASE WHEN regexp_full_match(FEC_INI_EJECUCION, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(FEC_INI_EJECUCION, '%Y-%m-%d %H:%M:%S') END AS FEC_INI_EJECUCION, CASE WHEN regexp_full_match(FEC_FIN_EJECUCION, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(FEC_FIN_EJECUCION, '%Y-%m-%d %H:%M:%S') END AS FEC_FIN_EJECUCION, CASE WHEN regexp_full_match(FEC_INI_EJEC_FISICA, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(FEC_INI_EJEC_FISICA, '%Y-%m-%d %H:%M:%S') END AS FEC_INI_EJEC_FISICA, CASE WHEN regexp_full_match(FEC_FIN_EJEC_FISICA, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(FEC_FIN_EJEC_FISICA, '%Y-%m-%d %H:%M:%S') END AS FEC_FIN_EJEC_FISICA FROM a) SELECT src_line, CASE WHEN year(FECHA_REGISTRO) <= 2037 THEN FECHA_REGISTRO END AS FECHA_REGISTRO, CASE WHEN year(FECHA_VIABILIDAD) <= 2037 THEN FECHA_VIABILIDAD END AS FECHA_VIABILIDAD, CASE WHEN year(FEC_INI_EJECUCION) <= 2037 THEN FEC_INI_EJECUCION END AS FEC_INI_EJECUCION, CASE WHEN year(FEC_FIN_EJECUCION) <= 2037 THEN FEC_FIN_EJECUCION END AS FEC_FIN_EJECUCION, CASE WHEN year(FEC_INI_EJEC_FISICA) <= 2037 THEN FEC_INI_EJEC_FISICA END AS FEC_INI_EJEC_FISICA, CASE WHEN year(FEC_FIN_EJEC_FISICA) <= 2037 THEN FEC_FIN_EJEC_FISICA END AS FEC_FIN_EJEC_FISICA FROM p
