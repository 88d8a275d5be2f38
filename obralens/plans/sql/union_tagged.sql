SELECT src_line, CODIGO_UNICO, NOMBRE_INVERSION, ESTADO, SITUACION, MONTO_VIABLE, COSTO_ACTUALIZADO, DEPARTAMENTO, PROVINCIA, DISTRITO, UBIGEO, SECTOR, ENTIDAD, TIPO_INVERSION, MARCO, NIVEL, FUNCION, FECHA_REGISTRO, FECHA_VIABILIDAD, FEC_INI_EJECUCION, FEC_FIN_EJECUCION, FEC_INI_EJEC_FISICA, FEC_FIN_EJEC_FISICA, LATITUD, LONGITUD, NUM_HABITANTES_BENEF, EXPEDIENTE_TECNICO, TIENE_F8, TIENE_F12B, TIENE_AVAN_FISICO, PIM_ANIO_ACTUAL, DEV_ANIO_ACTUAL, DEVEN_ACUMUL_ANIO_ANT, AVANCE_FISICO, AVANCE_EJECUCION, PRIMER_DEVENGADO, NULL::VARCHAR AS FEC_CIERRE, NULL::VARCHAR AS CULMINADA, NULL::VARCHAR AS INFORME_CIERRE, NULL::VARCHAR AS INICIO_EJEC_FISICA, NULL::VARCHAR AS CULMINA_EJEC_FISICA, 'ACTIVE' AS LIFECYCLE FROM inv_active UNION ALL SELECT src_line, CODIGO_UNICO, NOMBRE_INVERSION, ESTADO, SITUACION, MONTO_VIABLE, COSTO_ACTUALIZADO, DEPARTAMENTO, PROVINCIA, DISTRITO, UBIGEO, SECTOR, ENTIDAD, TIPO_INVERSION, MARCO, NIVEL, FUNCION, FECHA_REGISTRO, FECHA_VIABILIDAD, NULL::VARCHAR AS FEC_INI_EJECUCION, NULL::VARCHAR AS FEC_FIN_EJECUCION, NULL::VARCHAR AS FEC_INI_EJEC_FISICA, NULL::VARCHAR AS FEC_FIN_EJEC_FISICA, LATITUD, LONGITUD, NULL::VARCHAR AS NUM_HABITANTES_BENEF, NULL::VARCHAR AS EXPEDIENTE_TECNICO, NULL::VARCHAR AS TIENE_F8, NULL::VARCHAR AS TIENE_F12B, NULL::VARCHAR AS TIENE_AVAN_FISICO, NULL::VARCHAR AS PIM_ANIO_ACTUAL, NULL::VARCHAR AS DEV_ANIO_ACTUAL, NULL::VARCHAR AS DEVEN_ACUMUL_ANIO_ANT, NULL::VARCHAR AS AVANCE_FISICO, NULL::VARCHAR AS AVANCE_EJECUCION, NULL::VARCHAR AS PRIMER_DEVENGADO, FEC_CIERRE, CULMINADA, INFORME_CIERRE, INICIO_EJEC_FISICA, CULMINA_EJEC_FISICA, 'CLOSED' AS LIFECYCLE FROM inv_closed
