"""Cleaning the three raw registers into typed tables.

* :func:`clean_centres` -- one typed row per raw cultural-centre line.
* :func:`clean_schools` -- ordinary-modality school rows with repaired place names.
* :func:`census_counts`, :func:`merge_city` -- one population count per census area and age.
* :func:`census_sections` -- every census row with the area header it belongs to.

Inputs are raw string-cell tables carrying ``source`` and ``row_no``, as read by
:mod:`regiolens.sources`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiolens.functions.numeric import parse_positive_int, to_int
from regiolens.functions.text import fold_accents, slice_code
from regiolens.operators.aggregates import missing_share
from regiolens.operators.cleaning import collapse_prefix, patch_rows, recode_with_table, replace_sentinels
from regiolens.operators.ordered import bucketed_row_number, sectioned_scan
from regiolens.operators.relational import HOT_KEY_ROWS, salted_lookup

# Raw cultural-centre register columns, in file order.
CENTRE_COLUMNS = (
    "id_prov", "id_depto", "provincia", "departamento", "nombre", "domicilio", "piso", "cp",
    "cod_area", "telefono", "mail", "web", "info_adicional", "latitud", "longitud",
    "tipo_lat_lon", "fuente", "capacidad", "anio_inicio", "actualizacion",
)

# Raw school register columns, in file order.
SCHOOL_COLUMNS = (
    "jurisdiccion", "sector", "ambito", "departamento", "codigo_localidad", "localidad",
    "cueanexo", "nombre", "domicilio", "cp", "codigo_area", "telefono", "mail", "comun",
    "especial", "adultos", "nivel_inicial_maternal", "nivel_inicial_infantes", "primario",
    "secundario", "secundario_inet", "snu", "snu_inet",
)

# The seven education-level flag columns of the school register, levels 1 to 7.
LEVEL_FLAGS = (
    "nivel_inicial_maternal", "nivel_inicial_infantes", "primario", "secundario",
    "secundario_inet", "snu", "snu_inet",
)

# Raw census report columns.
CENSUS_COLUMNS = ("col_a", "edad", "poblacion", "pct", "acumulado_pct")

# The columns that the model is built from.
CENTRE_MODEL_COLUMNS = ("id_prov", "provincia", "departamento", "nombre", "mail", "capacidad")
SCHOOL_MODEL_COLUMNS = ("jurisdiccion", "departamento", "cueanexo", "nombre", "comun", *LEVEL_FLAGS)

# Header texts of the official school register, in the order of SCHOOL_COLUMNS.
SCHOOL_HEADERS = (
    "Jurisdicción", "Sector", "Ámbito", "Departamento", "Código de localidad", "Localidad",
    "Cueanexo", "Nombre", "Domicilio", "C. P.", "Código de área", "Teléfono", "Mail", "Común",
    "Especial", "Adultos", "Nivel inicial - Jardín maternal", "Nivel inicial - Jardín de infantes",
    "Primario", "Secundario", "Secundario - INET", "SNU", "SNU - INET",
)

# Name of the merged capital city department, and its census area code.
CITY_DEPARTMENT = "ciudad autonoma de buenos aires"
CITY_AREA = "AREA # 02000"
CITY_PROVINCE_CODE = "02"

# Department cells that mean "no data" in the centre register.
CENTRE_UNKNOWN_DEPARTMENT = ("0", "-", "s/d")


def _aliases(place_aliases: DataFrame, kind: str) -> DataFrame:
    return place_aliases.filter(F.col("kind") == F.lit(kind)).select("alias", "canonical")


def numbered_centres(centre_rows: DataFrame, centre_patches: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` of the centre register, ``nombre`` among them, with patches applied, and ``centre_id``.

    The id is the line's 0-based rank in (source, row_no) order over all files.
    """
    cells = centre_rows.select("source", "row_no", *columns)
    patched = patch_rows(cells, centre_patches, key="nombre", columns=[c for c in columns if c != "nombre"])
    return bucketed_row_number(patched, "source", "row_no", name="centre_id", start=0)


def clean_centres(centre_rows: DataFrame, centre_patches: DataFrame, place_aliases: DataFrame) -> DataFrame:
    """Clean the cultural-centre register: one row per raw line, repeats included.

    * ``centre_id`` -- 0-based rank of the line in (source, row_no) order over all files.
    * patches -- each patch whose ``nombre`` equals the line's ``nombre`` sets a cell.
    * ``province_id`` -- ``id_prov`` as an integer ('06' is 6); ``province`` unchanged.
    * ``department`` -- null for no-data cells, else folded and mapped through the
      ``centre_department`` aliases.
    * ``capacity`` -- parsed, rounded half up; zero, unknown or non-numeric text is null.
    """
    ranked = numbered_centres(centre_rows, centre_patches, CENTRE_MODEL_COLUMNS)
    typed = replace_sentinels(ranked, CENTRE_UNKNOWN_DEPARTMENT, ["departamento"]).select(
        "centre_id",
        to_int("id_prov").alias("province_id"),
        F.col("provincia").alias("province"),
        fold_accents("departamento").alias("department"),
        F.col("nombre").alias("name"),
        F.col("mail"),
        parse_positive_int("capacidad").alias("capacity"),
    )
    return recode_with_table(typed, "department", _aliases(place_aliases, "centre_department")).select(
        "centre_id", "province_id", "province", "department", "name", "mail", "capacity"
    )


def centre_provinces(centre_rows: DataFrame, centre_patches: DataFrame) -> DataFrame:
    """Distinct (province_id, province) of the patched centre register, nulls kept as values.

    The same values :func:`clean_centres` gives, without numbering or folding the rows.
    """
    cells = centre_rows.select("nombre", "id_prov", "provincia")
    patched = patch_rows(cells, centre_patches, key="nombre", columns=["id_prov", "provincia"])
    return patched.select(to_int("id_prov").alias("province_id"), F.col("provincia").alias("province")).distinct()


def _flag(c: str) -> Column:
    return F.when(F.col(c) == F.lit("1"), F.lit(1)).otherwise(F.lit(0))


def resolve_school_spellings(spellings: DataFrame, place_aliases: DataFrame) -> DataFrame:
    """Cleaned (province, department) for distinct (jurisdiccion, __dept_fold) spellings."""
    out = spellings.withColumn("department", collapse_prefix(F.col("__dept_fold"), "comuna", CITY_DEPARTMENT))
    out = recode_with_table(out, "department", _aliases(place_aliases, "school_department"))
    out = recode_with_table(out, "jurisdiccion", _aliases(place_aliases, "school_province"), out="province")
    extra = ["__rows"] if "__rows" in spellings.columns else []
    return out.select("jurisdiccion", "__dept_fold", "province", "department", *extra)


def school_place_spellings(school_rows: DataFrame, place_aliases: DataFrame) -> DataFrame:
    """Cleaned (province, department) for each distinct raw (jurisdiccion, folded departamento).

    Resolving the distinct spellings, not the rows, keeps the alias joins off the
    largest table; the rows then meet this small table once.  ``__rows`` counts
    the rows of each spelling (used to split hot spellings in that join).
    """
    spellings = school_rows.groupBy("jurisdiccion", fold_accents("departamento").alias("__dept_fold")).agg(
        F.count(F.lit(1)).alias("__rows")
    )
    return resolve_school_spellings(spellings, place_aliases)


def clean_schools(school_rows: DataFrame, place_aliases: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Clean the school register: rows whose ``comun`` is exactly '1', repeats kept.

    ``province`` maps register spellings to official names; ``department`` is
    folded, city districts ('comuna ...') become the city, then aliases apply;
    ``level_1`` .. ``level_7`` are 1 for a cell exactly '1', else 0.
    """
    ordinary = school_rows.filter(F.col("comun") == F.lit("1"))
    return _typed_schools(ordinary, place_aliases, hot_rows)


def _typed_schools(rows: DataFrame, place_aliases: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    keyed = rows.withColumn("__dept_fold", fold_accents("departamento"))
    places = school_place_spellings(rows, place_aliases)
    joined = salted_lookup(keyed, places, ["jurisdiccion", "__dept_fold"], "__rows", ["source", "row_no"], hot_rows)
    return joined.select(
        "source",
        "row_no",
        to_int("cueanexo").alias("school_id"),
        F.col("nombre").alias("name"),
        "province",
        "department",
        *[_flag(c).alias(f"level_{i + 1}") for i, c in enumerate(LEVEL_FLAGS)],
    )


def census_sections(census_rows: DataFrame) -> DataFrame:
    """Every census row with its section header, cut at the summary.

    Within a source in ``row_no`` order, a row whose ``edad`` contains 'AREA #'
    starts a section: it and every later row until the next header get
    ``area`` (the header's ``edad``) and ``area_name`` (its ``poblacion``).  The
    first 'RESUMEN' row of a source and everything after it are dropped.
    """
    return sectioned_scan(
        census_rows,
        F.coalesce(F.col("edad").contains("AREA #"), F.lit(False)),
        {"area": F.col("edad"), "area_name": F.col("poblacion")},
        F.coalesce(F.col("edad") == F.lit("RESUMEN"), F.lit(False)),
        partition="source",
        order="row_no",
    )


def kept_census_rows() -> Column:
    """Rows that carry data: not all-null, not a subtotal, a percentage present, not a header line."""
    all_null = F.lit(True)
    for c in CENSUS_COLUMNS:
        all_null = all_null & F.col(c).isNull()
    return (
        ~all_null
        & ~F.col("edad").eqNullSafe(F.lit("Total"))
        & F.col("pct").isNotNull()
        & ~F.col("edad").eqNullSafe(F.lit("Edad"))
    )


def census_counts(census_rows: DataFrame) -> DataFrame:
    """The data rows of each section: ``source, area, department, age, population``.

    Rows of the city's districts (province code '02') get the area and the name of the
    whole city, so several rows share one of its ages.  ``department`` is the folded name.
    """
    kept = census_sections(census_rows).filter(kept_census_rows())
    is_city = F.coalesce(slice_code(F.col("area"), 8, 2) == F.lit(CITY_PROVINCE_CODE), F.lit(False))
    return kept.select(
        "source",
        F.when(is_city, F.lit(CITY_AREA)).otherwise(F.col("area")).alias("area"),
        F.when(is_city, F.lit(CITY_DEPARTMENT)).otherwise(fold_accents("area_name")).alias("department"),
        to_int("edad", "int").alias("age"),
        to_int("poblacion", "bigint").alias("population"),
    )


def merge_city(counts: DataFrame) -> DataFrame:
    """One population count per (area, age): the rows of :func:`census_counts` with the city's summed.

    Only the city's rows are shuffled; ``counts`` is read twice, so pass a written table.
    """
    counts = counts.select("area", "department", "age", "population")
    is_city = F.col("area").eqNullSafe(F.lit(CITY_AREA))
    city = counts.filter(is_city).groupBy("area", "department", "age").agg(F.sum("population").alias("population"))
    return counts.filter(~is_city).unionByName(city)


def census_total_check(census_rows: DataFrame) -> DataFrame:
    """Per census area: population kept by flattening against the area's own Total row.

    ``kept_population`` sums the rows :func:`census_counts` keeps (before the
    city merge); ``total_population`` is the first 'Total' row's count;
    ``difference`` exposes rows lost, e.g. to a missing percentage.
    """
    sections = census_sections(census_rows).filter(F.col("area").isNotNull())
    kept = kept_census_rows()
    is_total = F.col("edad").eqNullSafe(F.lit("Total"))
    is_header = F.coalesce(F.col("edad").contains("AREA #"), F.lit(False))
    per_area = sections.groupBy("area").agg(
        F.coalesce(F.sum(F.when(kept, to_int("poblacion", "bigint"))), F.lit(0)).cast("bigint").alias("kept_population"),
        F.min_by(F.when(is_total, to_int("poblacion", "bigint")), F.when(is_total, F.struct("source", "row_no"))).alias(
            "total_population"
        ),
        F.min_by(F.col("area_name"), F.when(is_header, F.struct("source", "row_no"))).alias("__name"),
    )
    return per_area.select(
        "area",
        fold_accents("__name").alias("department"),
        "kept_population",
        "total_population",
        (F.col("total_population") - F.col("kept_population")).alias("difference"),
    )


def level_missing_share(school_rows: DataFrame) -> DataFrame:
    """Share of empty cells (null, '' or ' ') among the seven level flags of the raw register."""
    return missing_share(school_rows, LEVEL_FLAGS, missing=("", " "))
