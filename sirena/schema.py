"""Column groups, table schemas and CSV header mappings."""

INCIDENT_FIELDS = (
    "fecha",
    "provincia",
    "canton",
    "cod_parroquia",
    "parroquia",
    "servicio",
    "subtipo",
)
REQUIRED_FIELDS = ("fecha", "provincia", "canton", "cod_parroquia", "parroquia")
NAME_FIELDS = ("provincia", "canton", "parroquia", "servicio", "subtipo")
FINAL_FIELDS = (*INCIDENT_FIELDS, "dpa_parroq")

PLACE_FIELDS = ("provincia", "canton", "parroquia")
NORM_PLACE_FIELDS = ("prov_norm", "canton_norm", "parr_norm")

# Columns of the monthly and yearly outputs.
OUTPUT_FIELDS = (*INCIDENT_FIELDS, *NORM_PLACE_FIELDS, "dpa_parroq")

# File names are not unique across year folders, so the key includes the year.
FILE_KEY = ("source_year", "archivo_origen")

# Incidents have no ID; rows that match on these fields are likely duplicates of the same event.
EVENT_KEY = ("fecha", "canton", "parroquia", "cod_parroquia", "servicio", "subtipo")

# Code and official name of province, canton and parish.
CATALOG_FIELDS = (
    "dpa_provin",
    "dpa_despro",
    "dpa_canton",
    "dpa_descan",
    "dpa_parroq",
    "dpa_despar",
)

# File name suffixes for matched monthly files and consolidated yearly files.
MONTHLY_SUFFIX = "_georreferenciado.csv"
YEARLY_SUFFIX = "_completo_georreferenciado.csv"

RAW_SCHEMA = (
    "row_id bigint, source_year int, archivo_origen string, received_at timestamp_ntz, fecha string, "
    "provincia string, canton string, cod_parroquia string, parroquia string, servicio string, subtipo string"
)
FINAL_SCHEMA = (
    "fecha timestamp_ntz, provincia string, canton string, cod_parroquia string, parroquia string, "
    "servicio string, subtipo string, dpa_parroq string"
)

# Maps the lowercase ASCII column names used in code to their CSV headers, where the two differ.
HEADERS = {
    "fecha": "Fecha",
    "canton": "Canton",
    "cod_parroquia": "Cod_Parroquia",
    "parroquia": "Parroquia",
    "servicio": "Servicio",
    "subtipo": "Subtipo",
    "unnamed_7": "Unnamed: 7",
    "dpa_parroq": "DPA_PARROQ",
    "anio": "Año",
    "mes": "Mes",
    "hora": "Hora",
    "dia_semana": "DiaSemana",
    "anio_mes": "Año_Mes",
    "cantidad": "Cantidad",
}


def header(column: str) -> str:
    """Return the CSV header for a column."""
    return HEADERS.get(column, column)
