SELECT src_line, CODIGO_UNICO, ESTADO, SITUACION, MONTO_VIABLE, COSTO_ACTUALIZADO, DEPARTAMENTO, PROVINCIA, DISTRITO, UBIGEO, SECTOR, ENTIDAD, TIPO_INVERSION, MARCO, NIVEL, FUNCION, FECHA_REGISTRO, FECHA_VIABILIDAD, FEC_INI_EJECUCION, FEC_FIN_EJECUCION, FEC_INI_EJEC_FISICA, FEC_FIN_EJEC_FISICA, LATITUD, LONGITUD, NUM_HABITANTES_BENEF, EXPEDIENTE_TECNICO, TIENE_F8, TIENE_F12B, TIENE_AVAN_FISICO FROM inv_active
