WITH t AS (SELECT src_line, trim(replace(ULT_PROBLEMA, '"', ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS ULT_PROBLEMA FROM inv_tracking) SELECT src_line, ULT_PROBLEMA, CASE WHEN contains(lower(ULT_PROBLEMA), 'social') OR contains(lower(ULT_PROBLEMA), 'comunidad') OR contains(lower(ULT_PROBLEMA), 'poblacion') OR contains(lower(ULT_PROBLEMA), 'huelga') OR contains(lower(ULT_PROBLEMA), 'protesta') THEN 'SOCIAL' WHEN contains(lower(ULT_PROBLEMA), 'presupuesto') OR contains(lower(ULT_PROBLEMA), 'financiero') OR contains(lower(ULT_PROBLEMA), 'recursos') OR contains(lower(ULT_PROBLEMA), 'transferencia') OR contains(lower(ULT_PROBLEMA), 'dinero') OR contains(lower(ULT_PROBLEMA), 'pago') OR contains(lower(ULT_PROBLEMA), 'pension') THEN 'PRESUPUESTO' WHEN contains(lower(ULT_PROBLEMA), 'tecnico') OR contains(lower(ULT_PROBLEMA), 'expediente') OR contains(lower(ULT_PROBLEMA), 'terreno') OR contains(lower(ULT_PROBLEMA), 'diseño') OR contains(lower(ULT_PROBLEMA), 'suelo') OR contains(lower(ULT_PROBLEMA), 'clima') OR contains(lower(ULT_PROBLEMA), 'lluvia') THEN 'TECNICO' WHEN contains(lower(ULT_PROBLEMA), 'licitacion') OR contains(lower(ULT_PROBLEMA), 'contrato') OR contains(lower(ULT_PROBLEMA), 'arbitraje') OR contains(lower(ULT_PROBLEMA), 'proceso') OR contains(lower(ULT_PROBLEMA), 'legal') OR contains(lower(ULT_PROBLEMA), 'norma') OR contains(lower(ULT_PROBLEMA), 'adenda') THEN 'CONTRATACION' WHEN contains(lower(ULT_PROBLEMA), 'covid') OR contains(lower(ULT_PROBLEMA), 'pandemia') OR contains(lower(ULT_PROBLEMA), 'emergencia') OR contains(lower(ULT_PROBLEMA), 'sanitaria') THEN 'EMERGENCIA' END AS CATEGORIA_REGLA FROM t
