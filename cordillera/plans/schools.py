"""School register: typed rows, column presence audit and register reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cordillera.functions.numbers import to_number
from cordillera.functions.text import fold_accents, pad_code, strip, title_case
from cordillera.plans import enrolment
from cordillera.plans.enrolment import school_year
from cordillera.sources.register import REGISTER_COLUMNS, register_data_lines, register_headers, school_register_scan
from cordillera.tables import read_table

COUNT_COLUMNS = list(REGISTER_COLUMNS)[12:]
TEXT_COLUMNS = list(REGISTER_COLUMNS)[:12]


def clean_school_register(scan: DataFrame) -> DataFrame:
    """Sentinels (`-`, empty) to NULL, typed counts, title-cased places, padded codes and bach3_total."""
    def field(c: str):
        return F.when(~F.col(c).isin("-", ""), F.col(c))

    place = {c: title_case(strip(field(c))) for c in ("provincia", "canton", "parroquia")}
    codes = {
        "cod_provincia": pad_code(F.substring_index(field("cod_provincia"), ".", 1), 2),
        "cod_canton": pad_code(F.substring_index(field("cod_canton"), ".", 1), 4),
    }
    out = [F.col("source_file"), F.col("line_no")]
    for c in TEXT_COLUMNS:
        out.append((place.get(c) if c in place else codes.get(c, field(c))).alias(c))
    counts = {c: to_number(field(c)) for c in COUNT_COLUMNS}
    out += [v.alias(c) for c, v in counts.items()]
    f, m = counts["bach3_femenino"], counts["bach3_masculino"]
    out.append(F.coalesce(f + m, f, m).alias("bach3_total"))
    return scan.select(*out)


def register_required_columns(lines: DataFrame) -> DataFrame:
    """Per file and required column: header presence, data lines and filled lines; never stops a load."""
    names = F.array(*[F.struct(F.lit(c).alias("columna"), F.lit(h).alias("header")) for c, h in REGISTER_COLUMNS.items()])
    presence = register_headers(lines).select(
        "source_file", "__hdr", F.explode(names).alias("__req")
    ).select(
        "source_file",
        F.col("__req.columna").alias("columna"),
        F.coalesce(F.array_contains("__hdr", F.col("__req.header")), F.lit(False)).alias("presente"),
    )
    data = register_data_lines(lines)
    filled = {c: F.col(c).isNotNull() & ~F.col(c).isin("", "-") for c in REGISTER_COLUMNS}
    from cordillera.sources.register import field_by_name
    per_file = data.select("source_file", *[field_by_name(h).alias(c) for c, h in REGISTER_COLUMNS.items()]).groupBy(
        "source_file"
    ).agg(F.count(F.lit(1)).alias("__filas"), *[F.count_if(v).alias(c) for c, v in filled.items()])
    pairs = ", ".join(f"'{c}', `{c}`" for c in REGISTER_COLUMNS)
    long = per_file.selectExpr("source_file", "__filas", f"stack({len(REGISTER_COLUMNS)}, {pairs}) AS (columna, llenas)")
    joined = presence.join(long, ["source_file", "columna"], "left")
    return joined.select(
        "source_file",
        "columna",
        "presente",
        F.coalesce(F.col("__filas"), F.lit(0)).cast("bigint").alias("filas"),
        F.when(F.col("presente"), F.coalesce(F.col("llenas"), F.lit(0))).otherwise(0).cast("bigint").alias("llenas"),
    )


def top_provinces_by_graduates(clean_register: DataFrame, k: int = 5) -> DataFrame:
    """The k provinces with the most final-year secondary students (all-NULL groups sum to 0)."""
    totals = clean_register.groupBy("provincia").agg(F.coalesce(F.sum("bach3_total"), F.lit(0.0)).alias("bach3_total"))
    top = totals.orderBy(F.col("bach3_total").desc(), F.col("provincia").asc_nulls_last()).limit(k)
    ranked = top.withColumn(
        "posicion",
        F.row_number().over(Window.orderBy(F.col("bach3_total").desc(), F.col("provincia").asc_nulls_last())).cast("int"),
    )
    return ranked.select("posicion", "provincia", "bach3_total")


def school_level_frequencies(clean_register: DataFrame) -> DataFrame:
    """Register rows per non-NULL education level, most frequent first."""
    counts = clean_register.filter(F.col("nivel_educacion").isNotNull()).groupBy("nivel_educacion").agg(
        F.count(F.lit(1)).cast("bigint").alias("filas")
    )
    return counts.orderBy(F.col("filas").desc(), F.col("nivel_educacion").asc())


def final_year_outcomes(clean_register: DataFrame) -> DataFrame:
    """Final-year students per school year, province and sex: promoted, held back and dropped out, with rates.

    Rates are shares of the reported outcomes, which need not add up to the enrolled students.
    """
    outcomes = ("promovidos", "no_promovidos", "abandono")
    sides = [F.struct(F.lit(sex).alias("sexo"), F.col(enrolled).alias("estudiantes"), *[F.col(f"bach3_{short}_{c}").alias(c) for c in outcomes])
             for sex, enrolled, short in (("Femenino", "bach3_femenino", "fem"), ("Masculino", "bach3_masculino", "masc"))]
    by_sex = clean_register.select("anio_lectivo", "cod_provincia", F.inline(F.array(*sides)))
    sums = by_sex.groupBy("anio_lectivo", "cod_provincia", "sexo").agg(
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("estudiantes", *outcomes)])
    reported = F.col("promovidos") + F.col("no_promovidos") + F.col("abandono")
    return sums.select("*", *[F.try_divide(100 * F.col(c), reported).alias(f"pct_{c}") for c in outcomes])


def school_register_scan_at(spark: SparkSession, folder: str) -> DataFrame:
    return school_register_scan(read_table(spark, folder, "school_register_lines"))


def clean_school_register_at(spark: SparkSession, folder: str) -> DataFrame:
    return clean_school_register(school_register_scan_at(spark, folder))


def register_required_columns_at(spark: SparkSession, folder: str) -> DataFrame:
    return register_required_columns(read_table(spark, folder, "school_register_lines"))


def top_provinces_by_graduates_at(spark: SparkSession, folder: str) -> DataFrame:
    return top_provinces_by_graduates(clean_school_register_at(spark, folder))


def school_level_frequencies_at(spark: SparkSession, folder: str) -> DataFrame:
    return school_level_frequencies(clean_school_register_at(spark, folder))


def final_year_outcomes_at(spark: SparkSession, folder: str) -> DataFrame:
    return final_year_outcomes(clean_school_register_at(spark, folder))


def enrolment_vs_register(fact: DataFrame, institutions: DataFrame, locations: DataFrame,
                          clean_register: DataFrame) -> DataFrame:
    """Schools and students per province and school year in the school-history workbook against the
    school register files, with the differences, to flag drift between the two sources.

    Provinces are compared by folded name (trimmed, upper case, no accents) and school years by the
    `YYYY-YYYY` label; a side without rows for a pair shows NULL counts.
    """
    workbook = fact.join(institutions.select("cod_amie", "id_ubicacion"), "cod_amie").join(
        locations.select("id_ubicacion", "provincia"), "id_ubicacion"
    ).groupBy(fold_accents("provincia").alias("provincia"), "anio_lectivo").agg(
        F.count_distinct("cod_amie").cast("bigint").alias("instituciones_libro"),
        F.sum("total_estudiantes").cast("bigint").alias("estudiantes_libro"),
    )
    register = clean_register.groupBy(
        fold_accents("provincia").alias("provincia"), school_year(F.col("anio_lectivo")).alias("anio_lectivo")
    ).agg(
        F.count_distinct("amie").cast("bigint").alias("instituciones_registro"),
        F.sum("total_estudiantes").cast("bigint").alias("estudiantes_registro"),
    )
    # Each side has one row per pair; grouping also matches NULL provinces and years, which a join would not.
    counts = [c for side in (workbook, register) for c in side.columns[2:]]
    both = workbook.unionByName(register, allowMissingColumns=True).groupBy("provincia", "anio_lectivo").agg(
        *[F.max(c).alias(c) for c in counts])
    return both.select(
        "provincia", "anio_lectivo", "instituciones_libro", "instituciones_registro",
        (F.col("instituciones_libro") - F.col("instituciones_registro")).alias("dif_instituciones"),
        "estudiantes_libro", "estudiantes_registro",
        (F.col("estudiantes_libro") - F.col("estudiantes_registro")).alias("dif_estudiantes"),
    )


def enrolment_vs_register_reconciliation_at(spark: SparkSession, folder: str) -> DataFrame:
    clean = enrolment.enrolment_clean_rows_at(spark, folder)
    locations = enrolment.dim_location(clean)
    institutions = enrolment.dim_institution(clean, locations)
    return enrolment_vs_register(enrolment.fact_enrolment(clean), institutions, locations,
                                 clean_school_register_at(spark, folder))
