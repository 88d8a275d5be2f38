WITH a AS (SELECT src_line, trim(replace(MONTO_VIABLE, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS MONTO_VIABLE, trim(replace(COSTO_ACTUALIZADO, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS COSTO_ACTUALIZADO, trim(replace(LATITUD, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS LATITUD, trim(replace(LONGITUD, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS LONGITUD, trim(replace(NUM_HABITANTES_BENEF, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS NUM_HABITANTES_BENEF, trim(replace(AVANCE_FISICO, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS AVANCE_FISICO, trim(replace(AVANCE_EJECUCION, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS AVANCE_EJECUCION FROM inv_active) SELECT src_line, CASE WHEN regexp_full_match(MONTO_VIABLE, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(MONTO_VIABLE AS DOUBLE) END AS MONTO_VIABLE, CASE WHEN regexp_full_match(COSTO_ACTUALIZADO, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(COSTO_ACTUALIZADO AS DOUBLE) END AS COSTO_ACTUALIZADO, CASE WHEN regexp_full_match(LATITUD, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(LATITUD AS DOUBLE) END AS LATITUD, CASE WHEN regexp_full_match(LONGITUD, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(LONGITUD AS DOUBLE) END AS LONGITUD, CASE WHEN regexp_full_match(NUM_HABITANTES_BENEF, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NUM_HABITANTES_BENEF AS DOUBLE) END AS NUM_HABITANTES_BENEF, CASE WHEN regexp_full_match(AVANCE_FISICO, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(AVANCE_FISICO AS DOUBLE) END AS AVANCE_FISICO, CASE WHEN regexp_full_match(AVANCE_EJECUCION, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(AVANCE_EJECUCION AS DOUBLE) END AS AVANCE_EJECUCION FROM a
