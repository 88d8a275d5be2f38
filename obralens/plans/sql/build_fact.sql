WITH master AS (SELECT src_line, trim(replace(CODIGO_UNICO, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS CODIGO_UNICO, trim(replace(ESTADO, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS ESTADO, trim(replace(SITUACION, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS SITUACION, trim(replace(MONTO_VIABLE, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS MONTO_VIABLE, trim(replace(COSTO_ACTUALIZADO, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS COSTO_ACTUALIZADO, trim(replace(DEPARTAMENTO, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS DEPARTAMENTO, trim(replace(PROVINCIA, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS PROVINCIA, trim(replace(DISTRITO, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS DISTRITO, trim(replace(UBIGEO, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS UBIGEO, trim(replace(SECTOR, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS SECTOR, trim(replace(ENTIDAD, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS ENTIDAD, trim(replace(TIPO_INVERSION, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS TIPO_INVERSION, trim(replace(MARCO, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS MARCO, trim(replace(NIVEL, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS NIVEL, trim(replace(FUNCION, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS FUNCION, trim(replace(FECHA_REGISTRO, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS FECHA_REGISTRO, trim(replace(FECHA_VIABILIDAD, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS FECHA_VIABILIDAD, trim(replace(FEC_INI_EJECUCION, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS FEC_INI_EJECUCION, trim(replace(FEC_FIN_EJECUCION, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS FEC_FIN_EJECUCION, trim(replace(FEC_INI_EJEC_FISICA, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS FEC_INI_EJEC_FISICA, trim(replace(FEC_FIN_EJEC_FISICA, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS FEC_FIN_EJEC_FISICA, trim(replace(LATITUD, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS LATITUD, trim(replace(LONGITUD, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS LONGITUD, trim(replace(NUM_HABITANTES_BENEF, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS NUM_HABITANTES_BENEF, trim(replace(EXPEDIENTE_TECNICO, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS EXPEDIENTE_TECNICO, trim(replace(TIENE_F8, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS TIENE_F8, trim(replace(TIENE_F12B, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS TIENE_F12B, trim(replace(TIENE_AVAN_FISICO, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS TIENE_AVAN_FISICO, NULL::VARCHAR AS FEC_CIERRE, NULL::VARCHAR AS CULMINADA, NULL::VARCHAR AS INFORME_CIERRE, NULL::VARCHAR AS INICIO_EJEC_FISICA, NULL::VARCHAR AS CULMINA_EJEC_FISICA, 'ACTIVE' AS LIFECYCLE FROM inv_active UNION ALL SELECT src_line, trim(replace(CODIGO_UNICO, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS CODIGO_UNICO, trim(replace(ESTADO, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS ESTADO, trim(replace(SITUACION, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS SITUACION, trim(replace(MONTO_VIABLE, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS MONTO_VIABLE, trim(replace(COSTO_ACTUALIZADO, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS COSTO_ACTUALIZADO, trim(replace(DEPARTAMENTO, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS DEPARTAMENTO, trim(replace(PROVINCIA, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS PROVINCIA, trim(replace(DISTRITO, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS DISTRITO, trim(replace(UBIGEO, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS UBIGEO, trim(replace(SECTOR, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS SECTOR, trim(replace(ENTIDAD, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS ENTIDAD, trim(replace(TIPO_INVERSION, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS TIPO_INVERSION, trim(replace(MARCO, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS MARCO, trim(replace(NIVEL, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS NIVEL, trim(replace(FUNCION, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS FUNCION, trim(replace(FECHA_REGISTRO, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS FECHA_REGISTRO, trim(replace(FECHA_VIABILIDAD, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS FECHA_VIABILIDAD, NULL::VARCHAR AS FEC_INI_EJECUCION, NULL::VARCHAR AS FEC_FIN_EJECUCION, NULL::VARCHAR AS FEC_INI_EJEC_FISICA, NULL::VARCHAR AS FEC_FIN_EJEC_FISICA, trim(replace(LATITUD, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS LATITUD, trim(replace(LONGITUD, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS LONGITUD, NULL::VARCHAR AS NUM_HABITANTES_BENEF, NULL::VARCHAR AS EXPEDIENTE_TECNICO, NULL::VARCHAR AS TIENE_F8, NULL::VARCHAR AS TIENE_F12B, NULL::VARCHAR AS TIENE_AVAN_FISICO, trim(replace(FEC_CIERRE, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS FEC_CIERRE, trim(replace(CULMINADA, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS CULMINADA, trim(replace(INFORME_CIERRE, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS INFORME_CIERRE, trim(replace(INICIO_EJEC_FISICA, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS INICIO_EJEC_FISICA, trim(replace(CULMINA_EJEC_FISICA, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS CULMINA_EJEC_FISICA, 'CLOSED' FROM inv_closed),
     imputed AS (SELECT src_line, CODIGO_UNICO, CASE WHEN ESTADO IS NULL OR (trim(ESTADO, (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) = '') THEN 'DESCONOCIDO' ELSE ESTADO END AS ESTADO, CASE WHEN SITUACION IS NULL OR (trim(SITUACION, (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) = '') THEN 'DESCONOCIDO' ELSE SITUACION END AS SITUACION, MONTO_VIABLE, COSTO_ACTUALIZADO, CASE WHEN DEPARTAMENTO IS NULL OR (trim(DEPARTAMENTO, (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) = '') THEN 'DESCONOCIDO' ELSE DEPARTAMENTO END AS DEPARTAMENTO, CASE WHEN PROVINCIA IS NULL OR (trim(PROVINCIA, (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) = '') THEN 'DESCONOCIDO' ELSE PROVINCIA END AS PROVINCIA, CASE WHEN DISTRITO IS NULL OR (trim(DISTRITO, (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) = '') THEN 'DESCONOCIDO' ELSE DISTRITO END AS DISTRITO, UBIGEO, CASE WHEN SECTOR IS NULL OR (trim(SECTOR, (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) = '') THEN 'DESCONOCIDO' ELSE SECTOR END AS SECTOR, CASE WHEN ENTIDAD IS NULL OR (trim(ENTIDAD, (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) = '') THEN 'DESCONOCIDO' ELSE ENTIDAD END AS ENTIDAD, CASE WHEN TIPO_INVERSION IS NULL OR (trim(TIPO_INVERSION, (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) = '') THEN 'DESCONOCIDO' ELSE TIPO_INVERSION END AS TIPO_INVERSION, CASE WHEN MARCO IS NULL OR (trim(MARCO, (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) = '') THEN 'DESCONOCIDO' ELSE MARCO END AS MARCO, CASE WHEN NIVEL IS NULL OR (trim(NIVEL, (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) = '') THEN 'DESCONOCIDO' ELSE NIVEL END AS NIVEL, CASE WHEN FUNCION IS NULL OR (trim(FUNCION, (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) = '') THEN 'DESCONOCIDO' ELSE FUNCION END AS FUNCION, FECHA_REGISTRO, FECHA_VIABILIDAD, FEC_INI_EJECUCION, FEC_FIN_EJECUCION, FEC_INI_EJEC_FISICA, FEC_FIN_EJEC_FISICA, LATITUD, LONGITUD, NUM_HABITANTES_BENEF, EXPEDIENTE_TECNICO, TIENE_F8, TIENE_F12B, TIENE_AVAN_FISICO, FEC_CIERRE, CULMINADA, INFORME_CIERRE, INICIO_EJEC_FISICA, CULMINA_EJEC_FISICA, LIFECYCLE FROM master),
     trk AS (SELECT trim(replace(CODIGO_UNICO, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS CODIGO_UNICO, trim(replace(ULT_PROBLEMA, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS ULT_PROBLEMA, trim(replace(ULT_ESTADO_SITUACIONAL, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS ULT_ESTADO_SITUACIONAL, trim(replace(AVANCE_FISICO, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS AVANCE_FISICO, trim(replace(AVANCE_EJECUCION, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS AVANCE_EJECUCION, trim(replace(ULT_FEC_DECLA_ESTIM, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS ULT_FEC_DECLA_ESTIM, trim(replace(PRIMER_DEVENGADO, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS PRIMER_DEVENGADO, trim(replace(ULTIMO_DEVENGADO, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS ULTIMO_DEVENGADO, trim(replace(DEVENGADO_ACUMULADO, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS DEVENGADO_ACUMULADO FROM inv_tracking),
     joined AS (SELECT m.src_line, m.CODIGO_UNICO, m.ESTADO, m.SITUACION, m.MONTO_VIABLE, m.COSTO_ACTUALIZADO, m.DEPARTAMENTO, m.PROVINCIA, m.DISTRITO, m.UBIGEO, m.SECTOR, m.ENTIDAD, m.TIPO_INVERSION, m.MARCO, m.NIVEL, m.FUNCION, m.FECHA_REGISTRO, m.FECHA_VIABILIDAD, m.FEC_INI_EJECUCION, m.FEC_FIN_EJECUCION, m.FEC_INI_EJEC_FISICA, m.FEC_FIN_EJEC_FISICA, m.LATITUD, m.LONGITUD, m.NUM_HABITANTES_BENEF, m.EXPEDIENTE_TECNICO, m.TIENE_F8, m.TIENE_F12B, m.TIENE_AVAN_FISICO, m.FEC_CIERRE, m.CULMINADA, m.INFORME_CIERRE, m.INICIO_EJEC_FISICA, m.CULMINA_EJEC_FISICA, m.LIFECYCLE, t.ULT_PROBLEMA, t.ULT_ESTADO_SITUACIONAL, t.AVANCE_FISICO, t.AVANCE_EJECUCION, t.ULT_FEC_DECLA_ESTIM, t.PRIMER_DEVENGADO, t.ULTIMO_DEVENGADO, t.DEVENGADO_ACUMULADO, CASE WHEN regexp_full_match(t.PRIMER_DEVENGADO, '[0-9]{4}(0[1-9]|1[0-2])') THEN make_date(CAST(substr(t.PRIMER_DEVENGADO,1,4) AS INT), CAST(substr(t.PRIMER_DEVENGADO,5,2) AS INT), 1) END AS FEC_PRIMER_DEVENGADO, CASE WHEN regexp_full_match(t.ULTIMO_DEVENGADO, '[0-9]{4}(0[1-9]|1[0-2])') THEN make_date(CAST(substr(t.ULTIMO_DEVENGADO,1,4) AS INT), CAST(substr(t.ULTIMO_DEVENGADO,5,2) AS INT), 1) END AS FEC_ULTIMO_DEVENGADO, NULL::VARCHAR AS CATEGORIA_PROBLEMA FROM imputed m LEFT JOIN trk t ON m.CODIGO_UNICO = t.CODIGO_UNICO),
     silver AS (SELECT src_line, CODIGO_UNICO, ESTADO, SITUACION, CASE WHEN regexp_full_match(MONTO_VIABLE, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(MONTO_VIABLE AS DOUBLE) END AS MONTO_VIABLE, CASE WHEN regexp_full_match(COSTO_ACTUALIZADO, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(COSTO_ACTUALIZADO AS DOUBLE) END AS COSTO_ACTUALIZADO, DEPARTAMENTO, PROVINCIA, DISTRITO, UBIGEO, SECTOR, ENTIDAD, TIPO_INVERSION, MARCO, NIVEL, FUNCION, CASE WHEN year(CASE WHEN regexp_full_match(FECHA_REGISTRO, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(FECHA_REGISTRO, '%Y-%m-%d %H:%M:%S') END) <= 2037 THEN CASE WHEN regexp_full_match(FECHA_REGISTRO, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(FECHA_REGISTRO, '%Y-%m-%d %H:%M:%S') END END AS FECHA_REGISTRO, CASE WHEN year(CASE WHEN regexp_full_match(FECHA_VIABILIDAD, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(FECHA_VIABILIDAD, '%Y-%m-%d %H:%M:%S') END) <= 2037 THEN CASE WHEN regexp_full_match(FECHA_VIABILIDAD, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(FECHA_VIABILIDAD, '%Y-%m-%d %H:%M:%S') END END AS FECHA_VIABILIDAD, CASE WHEN year(CASE WHEN regexp_full_match(FEC_INI_EJECUCION, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(FEC_INI_EJECUCION, '%Y-%m-%d %H:%M:%S') END) <= 2037 THEN CASE WHEN regexp_full_match(FEC_INI_EJECUCION, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(FEC_INI_EJECUCION, '%Y-%m-%d %H:%M:%S') END END AS FEC_INI_EJECUCION, CASE WHEN year(CASE WHEN regexp_full_match(FEC_FIN_EJECUCION, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(FEC_FIN_EJECUCION, '%Y-%m-%d %H:%M:%S') END) <= 2037 THEN CASE WHEN regexp_full_match(FEC_FIN_EJECUCION, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(FEC_FIN_EJECUCION, '%Y-%m-%d %H:%M:%S') END END AS FEC_FIN_EJECUCION, CASE WHEN year(CASE WHEN regexp_full_match(FEC_INI_EJEC_FISICA, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(FEC_INI_EJEC_FISICA, '%Y-%m-%d %H:%M:%S') END) <= 2037 THEN CASE WHEN regexp_full_match(FEC_INI_EJEC_FISICA, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(FEC_INI_EJEC_FISICA, '%Y-%m-%d %H:%M:%S') END END AS FEC_INI_EJEC_FISICA, CASE WHEN year(CASE WHEN regexp_full_match(FEC_FIN_EJEC_FISICA, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(FEC_FIN_EJEC_FISICA, '%Y-%m-%d %H:%M:%S') END) <= 2037 THEN CASE WHEN regexp_full_match(FEC_FIN_EJEC_FISICA, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(FEC_FIN_EJEC_FISICA, '%Y-%m-%d %H:%M:%S') END END AS FEC_FIN_EJEC_FISICA, CASE WHEN regexp_full_match(LATITUD, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(LATITUD AS DOUBLE) END AS LATITUD, CASE WHEN regexp_full_match(LONGITUD, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(LONGITUD AS DOUBLE) END AS LONGITUD, CASE WHEN regexp_full_match(NUM_HABITANTES_BENEF, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NUM_HABITANTES_BENEF AS DOUBLE) END AS NUM_HABITANTES_BENEF, EXPEDIENTE_TECNICO, TIENE_F8, TIENE_F12B, TIENE_AVAN_FISICO, CASE WHEN year(CASE WHEN regexp_full_match(FEC_CIERRE, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(FEC_CIERRE, '%Y-%m-%d %H:%M:%S') END) <= 2037 THEN CASE WHEN regexp_full_match(FEC_CIERRE, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(FEC_CIERRE, '%Y-%m-%d %H:%M:%S') END END AS FEC_CIERRE, CULMINADA, INFORME_CIERRE, CASE WHEN year(CASE WHEN regexp_full_match(INICIO_EJEC_FISICA, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(INICIO_EJEC_FISICA, '%Y-%m-%d %H:%M:%S') END) <= 2037 THEN CASE WHEN regexp_full_match(INICIO_EJEC_FISICA, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(INICIO_EJEC_FISICA, '%Y-%m-%d %H:%M:%S') END END AS INICIO_EJEC_FISICA, CASE WHEN year(CASE WHEN regexp_full_match(CULMINA_EJEC_FISICA, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(CULMINA_EJEC_FISICA, '%Y-%m-%d %H:%M:%S') END) <= 2037 THEN CASE WHEN regexp_full_match(CULMINA_EJEC_FISICA, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(CULMINA_EJEC_FISICA, '%Y-%m-%d %H:%M:%S') END END AS CULMINA_EJEC_FISICA, LIFECYCLE, ULT_PROBLEMA, ULT_ESTADO_SITUACIONAL, CASE WHEN regexp_full_match(CASE WHEN TIENE_AVAN_FISICO = 'NO' AND AVANCE_FISICO IS NULL THEN '0.0' ELSE AVANCE_FISICO END, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(CASE WHEN TIENE_AVAN_FISICO = 'NO' AND AVANCE_FISICO IS NULL THEN '0.0' ELSE AVANCE_FISICO END AS DOUBLE) END AS AVANCE_FISICO, CASE WHEN regexp_full_match(AVANCE_EJECUCION, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(AVANCE_EJECUCION AS DOUBLE) END AS AVANCE_EJECUCION, CASE WHEN year(CASE WHEN regexp_full_match(ULT_FEC_DECLA_ESTIM, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(ULT_FEC_DECLA_ESTIM, '%Y-%m-%d %H:%M:%S') END) <= 2037 THEN CASE WHEN regexp_full_match(ULT_FEC_DECLA_ESTIM, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(ULT_FEC_DECLA_ESTIM, '%Y-%m-%d %H:%M:%S') END END AS ULT_FEC_DECLA_ESTIM, PRIMER_DEVENGADO, ULTIMO_DEVENGADO, CASE WHEN regexp_full_match(DEVENGADO_ACUMULADO, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(DEVENGADO_ACUMULADO AS DOUBLE) END AS DEVENGADO_ACUMULADO, FEC_PRIMER_DEVENGADO, FEC_ULTIMO_DEVENGADO, CATEGORIA_PROBLEMA FROM joined),
     g1 AS (SELECT src_line, CODIGO_UNICO, ESTADO, SITUACION, MONTO_VIABLE, COSTO_ACTUALIZADO, DEPARTAMENTO, PROVINCIA, DISTRITO, UBIGEO, SECTOR, ENTIDAD, TIPO_INVERSION, MARCO, NIVEL, FUNCION, FECHA_REGISTRO, FECHA_VIABILIDAD, FEC_INI_EJECUCION, FEC_FIN_EJECUCION, FEC_INI_EJEC_FISICA, FEC_FIN_EJEC_FISICA, LATITUD, LONGITUD, NUM_HABITANTES_BENEF, EXPEDIENTE_TECNICO, TIENE_F8, TIENE_F12B, TIENE_AVAN_FISICO, FEC_CIERRE, CULMINADA, INFORME_CIERRE, INICIO_EJEC_FISICA, CULMINA_EJEC_FISICA, LIFECYCLE, ULT_PROBLEMA, ULT_ESTADO_SITUACIONAL, ULT_FEC_DECLA_ESTIM, PRIMER_DEVENGADO, ULTIMO_DEVENGADO, DEVENGADO_ACUMULADO, FEC_PRIMER_DEVENGADO, FEC_ULTIMO_DEVENGADO, CATEGORIA_PROBLEMA, CASE WHEN LIFECYCLE = 'CLOSED' AND AVANCE_FISICO IS NULL THEN 100.0 ELSE AVANCE_FISICO END AS AVANCE_FISICO, AVANCE_EJECUCION FROM silver),
     g2 AS (SELECT src_line, CODIGO_UNICO, ESTADO, SITUACION, MONTO_VIABLE, COSTO_ACTUALIZADO, DEPARTAMENTO, PROVINCIA, DISTRITO, UBIGEO, SECTOR, ENTIDAD, TIPO_INVERSION, MARCO, NIVEL, FUNCION, FECHA_REGISTRO, FECHA_VIABILIDAD, FEC_INI_EJECUCION, FEC_FIN_EJECUCION, FEC_INI_EJEC_FISICA, FEC_FIN_EJEC_FISICA, LATITUD, LONGITUD, NUM_HABITANTES_BENEF, EXPEDIENTE_TECNICO, TIENE_F8, TIENE_F12B, TIENE_AVAN_FISICO, FEC_CIERRE, CULMINADA, INFORME_CIERRE, INICIO_EJEC_FISICA, CULMINA_EJEC_FISICA, LIFECYCLE, ULT_PROBLEMA, ULT_ESTADO_SITUACIONAL, CASE WHEN AVANCE_FISICO > 100 THEN 100.0 ELSE AVANCE_FISICO END AS AVANCE_FISICO, CASE WHEN AVANCE_EJECUCION > 100 THEN 100.0 ELSE AVANCE_EJECUCION END AS AVANCE_EJECUCION, ULT_FEC_DECLA_ESTIM, PRIMER_DEVENGADO, ULTIMO_DEVENGADO, DEVENGADO_ACUMULADO, FEC_PRIMER_DEVENGADO, FEC_ULTIMO_DEVENGADO, CATEGORIA_PROBLEMA FROM g1),
     gold AS (SELECT src_line, CODIGO_UNICO, ESTADO, SITUACION, MONTO_VIABLE, COSTO_ACTUALIZADO, DEPARTAMENTO, PROVINCIA, DISTRITO, UBIGEO, SECTOR, ENTIDAD, TIPO_INVERSION, MARCO, NIVEL, FUNCION, FECHA_REGISTRO, FECHA_VIABILIDAD, FEC_INI_EJECUCION, FEC_FIN_EJECUCION, FEC_INI_EJEC_FISICA, FEC_FIN_EJEC_FISICA, LATITUD, LONGITUD, NUM_HABITANTES_BENEF, EXPEDIENTE_TECNICO, TIENE_F8, TIENE_F12B, TIENE_AVAN_FISICO, FEC_CIERRE, CULMINADA, INFORME_CIERRE, INICIO_EJEC_FISICA, CULMINA_EJEC_FISICA, LIFECYCLE, ULT_PROBLEMA, ULT_ESTADO_SITUACIONAL, AVANCE_FISICO, AVANCE_EJECUCION, ULT_FEC_DECLA_ESTIM, PRIMER_DEVENGADO, ULTIMO_DEVENGADO, DEVENGADO_ACUMULADO, FEC_PRIMER_DEVENGADO, FEC_ULTIMO_DEVENGADO, CATEGORIA_PROBLEMA, AVANCE_EJECUCION - AVANCE_FISICO AS BRECHA, date_sub('day', ULT_FEC_DECLA_ESTIM, TIMESTAMP '2027-01-01 00:00:00') AS DIAS_SIN_REPORTE, date_sub('day', FECHA_REGISTRO, FEC_INI_EJECUCION) AS DIAS_ARRANQUE, date_sub('day', FEC_INI_EJECUCION, FEC_FIN_EJECUCION) AS DIAS_PLANIFICADOS, CAST(AVANCE_FISICO IS NULL AS TINYINT) AS FLAG_SIN_AVANCE_FISICO, CAST(FEC_FIN_EJECUCION <= FEC_INI_EJECUCION AS TINYINT) AS FLAG_FECHAS_INCONSISTENTES FROM g2),
     banded AS (SELECT src_line, CODIGO_UNICO, ESTADO, SITUACION, MONTO_VIABLE, COSTO_ACTUALIZADO, DEPARTAMENTO, PROVINCIA, DISTRITO, UBIGEO, SECTOR, ENTIDAD, TIPO_INVERSION, MARCO, NIVEL, FUNCION, FECHA_REGISTRO, FECHA_VIABILIDAD, FEC_INI_EJECUCION, FEC_FIN_EJECUCION, FEC_INI_EJEC_FISICA, FEC_FIN_EJEC_FISICA, LATITUD, LONGITUD, NUM_HABITANTES_BENEF, EXPEDIENTE_TECNICO, TIENE_F8, TIENE_F12B, TIENE_AVAN_FISICO, FEC_CIERRE, CULMINADA, INFORME_CIERRE, INICIO_EJEC_FISICA, CULMINA_EJEC_FISICA, LIFECYCLE, ULT_PROBLEMA, ULT_ESTADO_SITUACIONAL, AVANCE_FISICO, AVANCE_EJECUCION, ULT_FEC_DECLA_ESTIM, PRIMER_DEVENGADO, ULTIMO_DEVENGADO, DEVENGADO_ACUMULADO, FEC_PRIMER_DEVENGADO, FEC_ULTIMO_DEVENGADO, CATEGORIA_PROBLEMA, BRECHA, DIAS_SIN_REPORTE, DIAS_ARRANQUE, DIAS_PLANIFICADOS, FLAG_SIN_AVANCE_FISICO, FLAG_FECHAS_INCONSISTENTES, CASE WHEN BRECHA IS NULL THEN 'SIN DATO' WHEN BRECHA <= 10 THEN 'NORMAL' WHEN BRECHA <= 30 THEN 'ALERTA' ELSE 'CRITICO' END AS SEMAFORO_BRECHA, CASE WHEN DIAS_SIN_REPORTE IS NULL THEN 'SIN DATO' WHEN DIAS_SIN_REPORTE <= 30 THEN 'AL DIA' WHEN DIAS_SIN_REPORTE <= 90 THEN 'REZAGADO' ELSE 'PARALIZADO' END AS SEMAFORO_REPORTE, CASE WHEN COSTO_ACTUALIZADO < 500000 THEN 'PEQUENO' WHEN COSTO_ACTUALIZADO < 5000000 THEN 'MEDIANO' WHEN COSTO_ACTUALIZADO < 50000000 THEN 'GRANDE' ELSE 'MEGAPROYECTO' END AS RANGO_COSTO, round(CASE WHEN COSTO_ACTUALIZADO <> 0 THEN DEVENGADO_ACUMULADO / COSTO_ACTUALIZADO * 100 END, 2) AS PCT_EJECUCION_PRESUPUESTAL FROM gold),
     firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY CODIGO_UNICO ORDER BY CASE LIFECYCLE WHEN 'ACTIVE' THEN 0 WHEN 'CLOSED' THEN 1 ELSE 2 END, src_line, ESTADO ASC NULLS FIRST, SITUACION ASC NULLS FIRST, MONTO_VIABLE ASC NULLS FIRST, COSTO_ACTUALIZADO ASC NULLS FIRST, DEPARTAMENTO ASC NULLS FIRST, PROVINCIA ASC NULLS FIRST, DISTRITO ASC NULLS FIRST, UBIGEO ASC NULLS FIRST, SECTOR ASC NULLS FIRST, ENTIDAD ASC NULLS FIRST, TIPO_INVERSION ASC NULLS FIRST, MARCO ASC NULLS FIRST, NIVEL ASC NULLS FIRST, FUNCION ASC NULLS FIRST, FECHA_REGISTRO ASC NULLS FIRST, FECHA_VIABILIDAD ASC NULLS FIRST, FEC_INI_EJECUCION ASC NULLS FIRST, FEC_FIN_EJECUCION ASC NULLS FIRST, FEC_INI_EJEC_FISICA ASC NULLS FIRST, FEC_FIN_EJEC_FISICA ASC NULLS FIRST, LATITUD ASC NULLS FIRST, LONGITUD ASC NULLS FIRST, NUM_HABITANTES_BENEF ASC NULLS FIRST, EXPEDIENTE_TECNICO ASC NULLS FIRST, TIENE_F8 ASC NULLS FIRST, TIENE_F12B ASC NULLS FIRST, TIENE_AVAN_FISICO ASC NULLS FIRST, FEC_CIERRE ASC NULLS FIRST, CULMINADA ASC NULLS FIRST, INFORME_CIERRE ASC NULLS FIRST, INICIO_EJEC_FISICA ASC NULLS FIRST, CULMINA_EJEC_FISICA ASC NULLS FIRST, ULT_PROBLEMA ASC NULLS FIRST, ULT_ESTADO_SITUACIONAL ASC NULLS FIRST, AVANCE_FISICO ASC NULLS FIRST, AVANCE_EJECUCION ASC NULLS FIRST, ULT_FEC_DECLA_ESTIM ASC NULLS FIRST, PRIMER_DEVENGADO ASC NULLS FIRST, ULTIMO_DEVENGADO ASC NULLS FIRST, DEVENGADO_ACUMULADO ASC NULLS FIRST, FEC_PRIMER_DEVENGADO ASC NULLS FIRST, FEC_ULTIMO_DEVENGADO ASC NULLS FIRST, CATEGORIA_PROBLEMA ASC NULLS FIRST, BRECHA ASC NULLS FIRST, DIAS_SIN_REPORTE ASC NULLS FIRST, DIAS_ARRANQUE ASC NULLS FIRST, DIAS_PLANIFICADOS ASC NULLS FIRST, FLAG_SIN_AVANCE_FISICO ASC NULLS FIRST, FLAG_FECHAS_INCONSISTENTES ASC NULLS FIRST, SEMAFORO_BRECHA ASC NULLS FIRST, SEMAFORO_REPORTE ASC NULLS FIRST, RANGO_COSTO ASC NULLS FIRST, PCT_EJECUCION_PRESUPUESTAL ASC NULLS FIRST) AS __rn FROM banded) WHERE __rn = 1),
     starord AS (SELECT *, CASE LIFECYCLE WHEN 'ACTIVE' THEN 0 WHEN 'CLOSED' THEN 1 ELSE 2 END AS __r FROM banded),
     loc1 AS (SELECT UBIGEO, arg_min(struct_pack(DEPARTAMENTO, PROVINCIA, DISTRITO, LATITUD, LONGITUD), struct_pack(__r, src_line)) AS a FROM starord GROUP BY UBIGEO),
     dim_location AS (SELECT CAST(row_number() OVER (ORDER BY UBIGEO NULLS LAST) AS BIGINT) AS SK_Ubicacion, UBIGEO, a.DEPARTAMENTO, a.PROVINCIA, a.DISTRITO, a.LATITUD, a.LONGITUD FROM loc1),
     inst1 AS (SELECT SECTOR, ENTIDAD, arg_min(NIVEL, struct_pack(__r, src_line)) AS NIVEL FROM starord GROUP BY SECTOR, ENTIDAD),
     dim_institution AS (SELECT CAST(row_number() OVER (ORDER BY SECTOR, ENTIDAD) AS BIGINT) AS SK_Institucion, SECTOR, ENTIDAD, NIVEL FROM inst1),
     str1 AS (SELECT FUNCION, arg_min(struct_pack(TIPO_INVERSION, MARCO), struct_pack(__r, src_line)) AS a FROM starord GROUP BY FUNCION),
     dim_structure AS (SELECT CAST(row_number() OVER (ORDER BY FUNCION) AS BIGINT) AS SK_Estructura, FUNCION, a.TIPO_INVERSION, a.MARCO FROM str1),
     fact AS (SELECT f.CODIGO_UNICO AS SK_Proyecto, l.SK_Ubicacion, i.SK_Institucion, s.SK_Estructura,
                     coalesce(CAST(year(f.FECHA_REGISTRO)*10000 + month(f.FECHA_REGISTRO)*100 + day(f.FECHA_REGISTRO) AS BIGINT), -1) AS SK_Tiempo_FECHA_REGISTRO, coalesce(CAST(year(f.FECHA_VIABILIDAD)*10000 + month(f.FECHA_VIABILIDAD)*100 + day(f.FECHA_VIABILIDAD) AS BIGINT), -1) AS SK_Tiempo_FECHA_VIABILIDAD, coalesce(CAST(year(f.FEC_INI_EJECUCION)*10000 + month(f.FEC_INI_EJECUCION)*100 + day(f.FEC_INI_EJECUCION) AS BIGINT), -1) AS SK_Tiempo_FEC_INI_EJECUCION, coalesce(CAST(year(f.FEC_FIN_EJECUCION)*10000 + month(f.FEC_FIN_EJECUCION)*100 + day(f.FEC_FIN_EJECUCION) AS BIGINT), -1) AS SK_Tiempo_FEC_FIN_EJECUCION, coalesce(CAST(year(f.ULT_FEC_DECLA_ESTIM)*10000 + month(f.ULT_FEC_DECLA_ESTIM)*100 + day(f.ULT_FEC_DECLA_ESTIM) AS BIGINT), -1) AS SK_Tiempo_ULT_FEC_DECLA_ESTIM,
                     f.LIFECYCLE, f.COSTO_ACTUALIZADO, f.MONTO_VIABLE, f.DEVENGADO_ACUMULADO, f.PCT_EJECUCION_PRESUPUESTAL, f.AVANCE_FISICO, f.AVANCE_EJECUCION,
                     f.BRECHA, f.DIAS_SIN_REPORTE, f.DIAS_ARRANQUE, f.DIAS_PLANIFICADOS, f.SEMAFORO_BRECHA, f.SEMAFORO_REPORTE, f.RANGO_COSTO,
                     f.NUM_HABITANTES_BENEF, f.FLAG_SIN_AVANCE_FISICO, f.FLAG_FECHAS_INCONSISTENTES
              FROM firsts f LEFT JOIN dim_location l ON f.UBIGEO = l.UBIGEO
                   LEFT JOIN dim_institution i ON f.SECTOR = i.SECTOR AND f.ENTIDAD = i.ENTIDAD
                   LEFT JOIN dim_structure s ON f.FUNCION = s.FUNCION),
     star AS (SELECT fact.*, i.SECTOR, l.DEPARTAMENTO FROM fact LEFT JOIN dim_institution i ON fact.SK_Institucion = i.SK_Institucion
                                                  LEFT JOIN dim_location l ON fact.SK_Ubicacion = l.SK_Ubicacion),
     cal AS (SELECT CAST(d AS DATE) AS FECHA, CAST(year(d) AS INT) AS ANIO, CAST(year(d) * 10000 + month(d) * 100 + day(d) AS BIGINT) AS SK_Tiempo
             FROM range(DATE '2000-01-01', DATE '2036-01-01', INTERVAL 1 DAY) t(d)) SELECT * FROM fact
