"""DuckDB SQL expressions and subqueries shared by the ``*_SQL`` statements in the query modules."""

_WHITESPACE_PATTERN = r"[\s\pZ\x0b\x1c-\x1f\x{85}]"

WEEKDAYS = "['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo']"
MONTHS = "['Ene', 'Feb', 'Mar', 'Abr', 'May', 'Jun', 'Jul', 'Ago', 'Sep', 'Oct', 'Nov', 'Dic']"


def normalized(text: str) -> str:
    """Return SQL that normalizes a name: trim and collapse whitespace, lowercase, and strip accents."""
    result = f"strip_accents(lower(regexp_replace({trimmed(text)}, '{_WHITESPACE_PATTERN}+', ' ', 'g')))"
    result = f"""translate({result}, 'øºª“”‘’', 'ooa""''''')"""
    return f"replace(replace(replace({result}, 'ß', 'ss'), 'æ', 'ae'), 'œ', 'oe')"


def trimmed(text: str) -> str:
    """Return SQL that strips leading and trailing whitespace."""
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def cleaned_code(code: str) -> str:
    """Return SQL that removes a trailing ``.0`` from a code, then trims it."""
    return trimmed(rf"regexp_replace({code}, '\.0$', '')")


def padded_code(code: str) -> str:
    """Return SQL that cleans a code and zero-pads it to six characters if it consists of one to six digits."""
    code_expr = cleaned_code(code)
    return f"CASE WHEN regexp_full_match({code_expr}, '[0-9]{{1,6}}') THEN lpad({code_expr}, 6, '0') ELSE {code_expr} END"


def join_key(code: str) -> str:
    """Return SQL that cleans a code and zero-pads it to at least six characters, numeric or not."""
    code_expr = cleaned_code(code)
    return f"CASE WHEN length({code_expr}) < 6 THEN lpad({code_expr}, 6, '0') ELSE {code_expr} END"


def parse_integer(text: str) -> str:
    """Return SQL that parses an optionally signed string of digits as a BIGINT; other values become null."""
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS BIGINT) END"


def integer_part(text: str) -> str:
    """Return SQL that extracts the integer part of a decimal string."""
    return (
        rf"TRY_CAST(regexp_extract({text}, '^([+-]?[0-9]+)(\.[0-9]+)?$', 1) AS BIGINT)"
    )


def incident_date(text: str) -> str:
    """Return SQL that parses a day-first or ISO date with an optional time."""
    time_pattern = r"([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?"
    pattern = rf" *((\d\d?/\d\d?/|\d\d?-\d\d?-)\d{{4}}( {time_pattern})?|\d{{4}}-\d\d-\d\d([ T]{time_pattern})?) *"
    formats = [
        date + time
        for date in ("%d/%m/%Y", "%d-%m-%Y", "%Y-%m-%d")
        for time in ("", " %H:%M", " %H:%M:%S")
    ]
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_strptime(replace({text}, 'T', ' '), {formats}) END"


def percentage(numerator: str, denominator: str) -> str:
    """Return SQL for a percentage rounded half-even to two decimals, or 0 if the denominator is 0."""
    return f"coalesce(round_even(({numerator}) * 10000 / nullif({denominator}, 0), 0) / 100, 0)"


def fields(line: str, separator: str) -> str:
    """Return SQL that splits a delimited line into fields and unquotes them."""
    field_pattern = (
        f"""{separator} || '((?:"(?:[^"]|"")*"?)?[^' || {separator} || ']*)'"""
    )
    raw_fields = f"regexp_extract_all({separator} || {line}, {field_pattern}, 1)"
    quoted_pattern = """'^"((?:[^"]|"")*)"?(.*)'"""
    unquoted = f"""replace(regexp_extract(f, {quoted_pattern}, 1), '""', '"') || regexp_extract(f, {quoted_pattern}, 2)"""
    return f"""list_transform({raw_fields}, lambda f: CASE WHEN f LIKE '"%' THEN {unquoted} ELSE f END)"""


def cleaned(table: str) -> str:
    """Return a subquery that cleans a raw table and drops rows with a null or placeholder province."""
    names = ", ".join(
        f"{normalized(c)} AS {c}"
        for c in ("provincia", "canton", "parroquia", "servicio", "subtipo")
    )
    return f"""(
        SELECT * FROM (
            SELECT * REPLACE (
                {incident_date("fecha")} AS fecha, {padded_code("cod_parroquia")} AS cod_parroquia, {names})
            FROM {table})
        WHERE provincia NOT IN ('0', 'zona no delimitada'))"""


CATALOG = f"""(
    SELECT catalog_year, dpa_provin, dpa_despro, dpa_canton, dpa_descan, dpa_parroq, dpa_despar,
           {normalized("dpa_despro")} AS prov_norm, {normalized("dpa_descan")} AS canton_norm,
           {normalized("dpa_despar")} AS parr_norm, {join_key("dpa_parroq")} AS parish_code
    FROM parish_catalog)"""

PARISHES = f"(SELECT * FROM {CATALOG} WHERE parish_code IS NOT NULL)"


def georeferenced(
    table: str, catalog: str = CATALOG, edition: str = "i.source_year"
) -> str:
    """Return a subquery that cleans a raw table, derives the join key and looks up the official code."""
    return f"""(
        SELECT i.*, c.parish_code AS dpa_parroq
        FROM (SELECT * REPLACE ({join_key("cod_parroquia")} AS cod_parroquia) FROM {cleaned(table)}) i
        LEFT JOIN (SELECT DISTINCT catalog_year, parish_code FROM {catalog}) c
               ON c.parish_code = i.cod_parroquia AND c.catalog_year = {edition})"""


CLEANED = cleaned("incidents_raw")
GEOREFERENCED = georeferenced("incidents_raw")

FINAL = f"""(SELECT *, {join_key("dpa_parroq")} AS parish_code FROM incident_history WHERE dpa_parroq IS NOT NULL)"""

FILES = f"""(
    SELECT *, {fields("regexp_replace(header_line, '^' || chr(65279), '')", "separator")} AS header
    FROM (
        SELECT *,
               TRY_CAST(regexp_extract(file_path, '^([0-9]{{4}})/[^/]+$', 1) AS INTEGER) AS source_year,
               string_split(file_path, '/')[-1] AS archivo_origen,
               CASE WHEN source_year IS NULL THEN 'ignored'
                    WHEN archivo_origen GLOB 'emergencias_*_completo_georreferenciado.csv'
                      OR archivo_origen GLOB 'eventos_*_completo_georreferenciado.csv' THEN 'yearly'
                    WHEN archivo_origen GLOB 'emergencias_*_georreferenciado.csv'
                      OR archivo_origen GLOB 'incidentes_*_georreferenciado.csv' THEN 'monthly'
                    WHEN archivo_origen GLOB '*_georreferenciado.csv' THEN 'ignored'
                    WHEN archivo_origen GLOB 'emergencias_*.csv' OR archivo_origen GLOB 'incidentes_*.csv' THEN 'raw'
                    ELSE 'ignored' END AS kind,
               CASE WHEN kind = 'raw' THEN ';' ELSE ',' END AS separator
        FROM source_files))"""

LINES = f"""(
    SELECT * FROM (
        SELECT f.*, line_text, {fields("line_text", "separator")} AS fields,
               1 + row_number() OVER (PARTITION BY file_id ORDER BY line_id) AS line_no
        FROM {FILES} f JOIN source_lines USING (file_id)
        WHERE kind <> 'ignored' AND header_line IS NOT NULL)
    WHERE line_text <> '')"""

REQUIRED_HEADERS = "['Fecha', 'provincia', 'Canton', 'Cod_Parroquia', 'Parroquia']"

COUNT_TABLE_KEYS = {
    "conteos_ano_mes": ("year(fecha)", "month(fecha)"),
    "conteos_dia_semana": ("isodow(fecha) - 1", "''"),
    "conteos_provincia": ("provincia", "''"),
    "evolucion_provincia": ("strftime(fecha, '%Y-%m')", "provincia"),
    "conteos_canton": ("canton", "provincia"),
    "conteos_ano_servicio": ("year(fecha)", "servicio"),
    "ranking_parroquias": ("parroquia", "provincia"),
}


def count_tables(incidents: str) -> str:
    """Return a subquery that unions the seven count tables for ``incidents``, including groups with null keys."""
    union_sql = " UNION ALL ".join(
        f"""SELECT '{name}' AS tabla, CAST({key_1} AS VARCHAR) AS clave_1, CAST({key_2} AS VARCHAR) AS clave_2,
                   count(*) AS cantidad
            FROM counted GROUP BY clave_1, clave_2"""
        for name, (key_1, key_2) in COUNT_TABLE_KEYS.items()
    )
    return f"(WITH counted AS MATERIALIZED {incidents} {union_sql})"
