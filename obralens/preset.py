"""Domain preset: the column names, labels, rules and thresholds of the
public-investment monitoring feeds.

The feeds are Spanish, so the names and labels are too. Operators take these
as arguments; this module only gathers the defaults in one place.
"""

from __future__ import annotations

from datetime import datetime

# Reporting date used when a caller does not pass one (UTC, no zone).
DEFAULT_AS_OF = datetime(2027, 1, 1, 0, 0, 0)

KEY = "CODIGO_UNICO"
RECORD_ID = "src_line"
LIFECYCLE = "LIFECYCLE"
ACTIVE = "ACTIVE"
CLOSED = "CLOSED"

# Feed names used in reports: active list, tracking form, closed list.
FEED_ACTIVE = "detalle"
FEED_TRACKING = "f12b"
FEED_CLOSED = "cierre"

# Stored table names of the three landed feeds.
TABLE_ACTIVE = "inv_active"
TABLE_CLOSED = "inv_closed"
TABLE_TRACKING = "inv_tracking"

# Allow-list of active-feed columns kept in silver, in output order.
ACTIVE_COLUMNS = [
    "CODIGO_UNICO", "ESTADO", "SITUACION", "MONTO_VIABLE", "COSTO_ACTUALIZADO",
    "DEPARTAMENTO", "PROVINCIA", "DISTRITO", "UBIGEO", "SECTOR", "ENTIDAD",
    "TIPO_INVERSION", "MARCO", "NIVEL", "FUNCION",
    "FECHA_REGISTRO", "FECHA_VIABILIDAD",
    "FEC_INI_EJECUCION", "FEC_FIN_EJECUCION",
    "FEC_INI_EJEC_FISICA", "FEC_FIN_EJEC_FISICA",
    "LATITUD", "LONGITUD", "NUM_HABITANTES_BENEF",
    "EXPEDIENTE_TECNICO",
    "TIENE_F8", "TIENE_F12B", "TIENE_AVAN_FISICO",
]

# Allow-list of closed-feed columns kept in silver, in output order.
CLOSED_COLUMNS = [
    "CODIGO_UNICO", "ESTADO", "SITUACION", "MONTO_VIABLE", "COSTO_ACTUALIZADO",
    "DEPARTAMENTO", "PROVINCIA", "DISTRITO", "UBIGEO", "SECTOR", "ENTIDAD",
    "TIPO_INVERSION", "MARCO", "NIVEL", "FUNCION",
    "FECHA_REGISTRO", "FECHA_VIABILIDAD",
    "LATITUD", "LONGITUD",
    "FEC_CIERRE", "CULMINADA", "INFORME_CIERRE",
    "INICIO_EJEC_FISICA", "CULMINA_EJEC_FISICA",
]

# Tracking-form columns joined onto every project row.
TRACKING_COLUMNS = [
    "CODIGO_UNICO",
    "ULT_PROBLEMA", "ULT_ESTADO_SITUACIONAL",
    "AVANCE_FISICO", "AVANCE_EJECUCION",
    "ULT_FEC_DECLA_ESTIM",
    "PRIMER_DEVENGADO", "ULTIMO_DEVENGADO",
    "DEVENGADO_ACUMULADO",
]

# Categorical columns whose missing values become IMPUTE_LABEL.
IMPUTED_CATEGORIES = [
    "DEPARTAMENTO", "PROVINCIA", "DISTRITO",
    "SECTOR", "ENTIDAD", "SITUACION", "ESTADO",
    "TIPO_INVERSION", "MARCO", "NIVEL", "FUNCION",
]
IMPUTE_LABEL = "DESCONOCIDO"

# Date-time columns stored as 'yyyy-MM-dd HH:mm:ss' text.
ACTIVE_TIMESTAMPS = [
    "FECHA_REGISTRO", "FECHA_VIABILIDAD",
    "FEC_INI_EJECUCION", "FEC_FIN_EJECUCION",
    "FEC_INI_EJEC_FISICA", "FEC_FIN_EJEC_FISICA",
]
SILVER_TIMESTAMPS = [
    "FECHA_REGISTRO", "FECHA_VIABILIDAD",
    "ULT_FEC_DECLA_ESTIM",
    "FEC_INI_EJECUCION", "FEC_FIN_EJECUCION",
    "FEC_INI_EJEC_FISICA", "FEC_FIN_EJEC_FISICA",
    "FEC_CIERRE",
    "INICIO_EJEC_FISICA", "CULMINA_EJEC_FISICA",
]
# Accrual months stored as 'yyyyMM' text.
YEAR_MONTH_COLUMNS = ["PRIMER_DEVENGADO", "ULTIMO_DEVENGADO"]

# Columns converted to doubles in silver.
SILVER_NUMBERS = [
    "MONTO_VIABLE", "COSTO_ACTUALIZADO",
    "AVANCE_FISICO", "AVANCE_EJECUCION",
    "DEVENGADO_ACUMULADO", "NUM_HABITANTES_BENEF",
    "LATITUD", "LONGITUD",
]
# Money, coordinate, head-count and progress columns of the active feed.
ACTIVE_NUMBERS = [
    "MONTO_VIABLE", "COSTO_ACTUALIZADO", "LATITUD", "LONGITUD",
    "NUM_HABITANTES_BENEF", "AVANCE_FISICO", "AVANCE_EJECUCION",
]

# Numeric columns audited by the raw-feed profile.
PROFILE_ACTIVE_NUMBERS = [
    "DEV_ANIO_ACTUAL", "AVANCE_FISICO", "PIM_ANIO_ACTUAL",
    "DEVEN_ACUMUL_ANIO_ANT", "COSTO_ACTUALIZADO", "MONTO_VIABLE",
    "AVANCE_EJECUCION", "NUM_HABITANTES_BENEF",
]
PROFILE_TRACKING_NUMBERS = ["AVANCE_FISICO", "DEVENGADO_ACUMULADO", "AVANCE_EJECUCION"]
PROGRESS_COLUMNS = ["AVANCE_FISICO", "AVANCE_EJECUCION"]
# Money columns whose outliers are kept as real high-value projects.
MONEY_COLUMNS = ["COSTO_ACTUALIZADO", "MONTO_VIABLE", "DEVENGADO_ACUMULADO", "DEVEN_ACUMUL_ANIO_ANT"]
# Date columns checked for far-future values in the profile.
AUDITED_DATES = ["FECHA_REGISTRO", "FECHA_VIABILIDAD", "FEC_INI_EJECUCION", "FEC_FIN_EJECUCION"]

# Keyword rules for problem texts, in priority order; each is a list of
# plain, accent-sensitive substrings searched in the lower-cased text.
PROBLEM_RULES = [
    ("SOCIAL", ["social", "comunidad", "poblacion", "huelga", "protesta"]),
    ("PRESUPUESTO", ["presupuesto", "financiero", "recursos", "transferencia", "dinero", "pago", "pension"]),
    ("TECNICO", ["tecnico", "expediente", "terreno", "diseño", "suelo", "clima", "lluvia"]),
    ("CONTRATACION", ["licitacion", "contrato", "arbitraje", "proceso", "legal", "norma", "adenda"]),
    ("EMERGENCIA", ["covid", "pandemia", "emergencia", "sanitaria"]),
]

# One anchor sentence per problem category, in rule order; texts no rule
# labels are matched to the most similar anchor.
PROBLEM_ANCHORS = [
    ("SOCIAL", "Conflictos con la comunidad, huelgas, paralización social, oposición de pobladores."),
    ("PRESUPUESTO", "Falta de presupuesto, demora en transferencia de recursos, problemas financieros."),
    ("TECNICO", "Deficiencias en expediente técnico, fallas de diseño, problemas de terreno o clima."),
    ("CONTRATACION", "Problemas en licitación, controversias contractuales, arbitraje, demora en selección."),
    ("EMERGENCIA", "Estado de emergencia, pandemia, covid-19, desastres naturales, fenómeno El Niño."),
]
FALLBACK_CATEGORY = "OTRO"
SEMANTIC_TOP_K = 2000

# Traffic-light bands: gap (percentage points), report staleness (days),
# cost (soles). Upper edges are inclusive for gap and staleness, strict for cost.
NO_DATA = "SIN DATO"
GAP_EDGES = (10.0, 30.0)
GAP_LABELS = ("NORMAL", "ALERTA", "CRITICO")
REPORT_EDGES = (30, 90)
REPORT_LABELS = ("AL DIA", "REZAGADO", "PARALIZADO")
COST_EDGES = (5e5, 5e6, 5e7)
COST_LABELS = ("PEQUENO", "MEDIANO", "GRANDE", "MEGAPROYECTO")

# Spanish month names for the calendar dimension, January to December.
MONTH_NAMES = ["Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio",
               "Julio", "Agosto", "Setiembre", "Octubre", "Noviembre", "Diciembre"]
CALENDAR_START = "2000-01-01"
CALENDAR_END = "2035-12-31"

# Descriptive columns of the project dimension.
PROJECT_COLUMNS = [
    "CODIGO_UNICO", "ESTADO", "SITUACION", "LIFECYCLE",
    "EXPEDIENTE_TECNICO", "TIENE_F8", "TIENE_F12B", "TIENE_AVAN_FISICO",
    "CULMINADA", "INFORME_CIERRE",
    "CATEGORIA_PROBLEMA", "ULT_PROBLEMA", "ULT_ESTADO_SITUACIONAL",
]

# Date columns turned into calendar keys on the fact.
FACT_DATES = ["FECHA_REGISTRO", "FECHA_VIABILIDAD", "FEC_INI_EJECUCION",
              "FEC_FIN_EJECUCION", "ULT_FEC_DECLA_ESTIM"]

# Measures, bands and flags copied onto the fact, in output order.
FACT_MEASURES = [
    "LIFECYCLE", "COSTO_ACTUALIZADO", "MONTO_VIABLE", "DEVENGADO_ACUMULADO",
    "PCT_EJECUCION_PRESUPUESTAL", "AVANCE_FISICO", "AVANCE_EJECUCION",
    "BRECHA", "DIAS_SIN_REPORTE", "DIAS_ARRANQUE", "DIAS_PLANIFICADOS",
    "SEMAFORO_BRECHA", "SEMAFORO_REPORTE", "RANGO_COSTO", "NUM_HABITANTES_BENEF",
    "FLAG_SIN_AVANCE_FISICO", "FLAG_FECHAS_INCONSISTENTES",
]
