"""School register CSV files read as lines: ten preamble lines, a `;` header, then data lines.

Lines arrive as (`source_file`, `line_no`, `line`). Fields are split with one regular expression
that honours double-quoted fields holding `;` and doubled quotes, so the split runs inside the JVM.
Each file's header is joined back by file name (one row per file), and fields are picked
by header name, so files may order or omit columns differently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREAMBLE_LINES = 10
HEADER_LINE = PREAMBLE_LINES + 1

# One field behind its `;`: a double-quoted run (with "" inside) or plain text up to the next `;`.
# Possessive quantifiers keep fields of any length off the stack.
FIELD_PATTERN = r';("(?:[^"]++|"")*+"|[^;]*+)'

# Output column and the exact header name it is read from.
REGISTER_COLUMNS = {
    "anio_lectivo": "Año_Lectivo",
    "amie": "AMIE",
    "nombre_institucion": "Nombre Institución",
    "zona": "Zona  ",
    "provincia": "Provincia",
    "cod_provincia": "Cod_Provincia",
    "canton": "Cantón",
    "cod_canton": "Cod_Cantón",
    "parroquia": "Parroquia",
    "tipo_educacion": "Tipo Educación",
    "nivel_educacion": "Nivel Educación",
    "sostenimiento": "Sostenimiento",
    "total_docentes": "Total_Docentes",
    "total_estudiantes": "Total_Estudiantes",
    "estudiantes_femenino": "Estudiantes_Femenino",
    "estudiantes_masculino": "Estudiantes_Masculino",
    "bach3_femenino": "EstudiantesFemeninoTercerAñoBACH",
    "bach3_masculino": "EstudiantesMasculinoTercerAñoBACH",
    "bach3_fem_promovidos": "EstudiantesFemeninoPromovidosTercerAñoBACH",
    "bach3_masc_promovidos": "EstudiantesMasculinoPromovidosTercerAñoBACH",
    "bach3_fem_no_promovidos": "EstudiantesFemeninoNoPromovidosTercerAñoBACH",
    "bach3_masc_no_promovidos": "EstudiantesMasculinoNoPromovidosTercerAñoBACH",
    "bach3_fem_abandono": "EstudiantesFemeninoAbandonoTercerAñoBACH",
    "bach3_masc_abandono": "EstudiantesMasculinoAbandonoTercerAñoBACH",
}


def split_fields(line: Column) -> Column:
    """Split a `;` line into unquoted fields; a byte-order mark at the start is ignored."""
    text = F.regexp_replace(line, "^﻿", "")
    raw = F.regexp_extract_all(F.concat(F.lit(";"), text), F.lit(FIELD_PATTERN), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
            F.replace(F.substring(f, 2, F.greatest(F.length(f) - 2, F.lit(0))), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each file line once: rows repeated with the same (source_file, line_no) are copies."""
    return lines.dropDuplicates(["source_file", "line_no"])


def register_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header fields."""
    return distinct_lines(lines.filter(F.col("line_no") == HEADER_LINE)).select(
        "source_file", split_fields(F.col("line")).alias("__hdr")
    )


def register_data_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines after the header, with their fields and their file's header."""
    data = distinct_lines(lines.filter(
        (F.col("line_no") > HEADER_LINE) & (F.regexp_replace("line", r"^[\s\x{FEFF}]+|\s+$", "") != "")
    )).select("source_file", "line_no", split_fields(F.col("line")).alias("__fields"))
    return data.join(register_headers(lines), "source_file")


def field_by_name(name: str) -> Column:
    """The field under header `name`, exactly as written; NULL when the header lacks it."""
    pos = F.array_position(F.col("__hdr"), name).cast("int")
    return F.when(pos > 0, F.try_element_at(F.col("__fields"), pos))


def school_register_scan(lines: DataFrame) -> DataFrame:
    """One text row per data line, keyed by file and line, with the 24 register fields."""
    data = register_data_lines(lines)
    return data.select(
        "source_file",
        F.col("line_no").cast("bigint").alias("line_no"),
        *[field_by_name(h).alias(c) for c, h in REGISTER_COLUMNS.items()],
    )
