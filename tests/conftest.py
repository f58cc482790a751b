import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from regiolens.plans.registers import CENSUS_COLUMNS, CENTRE_COLUMNS, SCHOOL_COLUMNS


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("regiolens-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _strings(cols):
    return ", ".join(f"{c} string" for c in cols)


@pytest.fixture(scope="session")
def tiny_folder(spark, tmp_path_factory):
    """Invented registers: two provinces, a name shared by two provinces, an unknown name."""
    folder = str(tmp_path_factory.mktemp("tiny"))

    def centre(row_no, prov, provincia, dep, name, mail, cap):
        cells = dict.fromkeys(CENTRE_COLUMNS)
        cells.update(id_prov=prov, id_depto="999", provincia=provincia, departamento=dep, nombre=name, mail=mail,
                     capacidad=cap)
        return ("centros.csv", row_no, *[cells[c] for c in CENTRE_COLUMNS])

    # Made-up centres and addresses.
    centres = [
        centre(0, "06", "Buenos Aires", "San José", "A", "a@one.example; b@one.example", "100"),
        centre(1, "6", "Buenos Aires", "SAN JOSE", "B", "c@Two.example.org", "101"),
        centre(2, "6", "Buenos Aires", "san jose", "C", "s/d", "200.0"),
        centre(3, "6", "Buenos Aires", "san jose", "D", None, "s/d"),
        centre(4, "10", "Catamarca", "San José", "E", "e@one.example", "50"),
        centre(5, "10", "Catamarca", "Nowhere", "F", "f@one.example", "150"),
    ]
    spark.createDataFrame(centres, "source string, row_no long, " + _strings(CENTRE_COLUMNS)).write.parquet(
        os.path.join(folder, "centre_rows.parquet")
    )

    def school(row_no, juris, dep, cue, name, comun, levels):
        cells = dict.fromkeys(SCHOOL_COLUMNS)
        cells.update(jurisdiccion=juris, departamento=dep, cueanexo=cue, nombre=name, comun=comun)
        # A made-up address, which a centre has too.
        cells["mail"] = "A@One.example" if cue == "1" else None
        flags = ["nivel_inicial_maternal", "nivel_inicial_infantes", "primario", "secundario",
                 "secundario_inet", "snu", "snu_inet"]
        for i, f in enumerate(flags):
            cells[f] = "1" if (i + 1) in levels else " "
        return ("escuelas.xlsx", row_no, *[cells[c] for c in SCHOOL_COLUMNS])

    schools = [
        school(0, "Buenos Aires", "SAN JOSÉ", "1", "Escuela 1", "1", {1, 2, 3}),
        school(1, "Buenos Aires", "SAN JOSÉ", "1", "Escuela 1", "1", {1, 2, 3}),
        school(2, "Buenos Aires", "San Jose", "2", "Escuela 2", "1", {4}),
        school(3, "Buenos Aires", "San Jose", "3", "Escuela 3", "0", {4}),
        school(4, "Catamarca", "Nowhere", "4", "Escuela 4", "1", {3}),
        school(5, "Catamarca", "Capital", "5", "Escuela 5", "1", {3}),
    ]
    spark.createDataFrame(schools, "source string, row_no long, " + _strings(SCHOOL_COLUMNS)).write.parquet(
        os.path.join(folder, "school_rows.parquet")
    )
    census = [
        ("c06.xlsx", 0, None, "AREA # 06700", "San José", None, None),
        ("c06.xlsx", 1, None, "4", "10", "1", "1"),
        ("c06.xlsx", 2, None, "7", "20", "1", "2"),
        ("c10.xlsx", 0, None, "AREA # 10700", "San José", None, None),
        ("c10.xlsx", 1, None, "15", "30", "1", "1"),
        ("c10.xlsx", 2, None, "AREA # 10001", "Capital", None, None),
        ("c10.xlsx", 3, None, "Edad", "Casos", "%", None),
        ("c10.xlsx", 4, None, "30", "0", "0.00", "100.00"),
    ]
    spark.createDataFrame(census, "source string, row_no long, " + _strings(CENSUS_COLUMNS)).write.parquet(
        os.path.join(folder, "census_rows.parquet")
    )
    spark.createDataFrame([("centre_department", "x", "y")], "kind string, alias string, canonical string").write.parquet(
        os.path.join(folder, "place_aliases.parquet")
    )
    spark.createDataFrame([("nobody", "mail", "z@z.example")], "nombre string, column_name string, value string").write.parquet(
        os.path.join(folder, "centre_patches.parquet")
    )
    spark.createDataFrame([(6, "pigue")], "province_id long, department string").write.parquet(
        os.path.join(folder, "extra_departments.parquet")
    )
    spark.createDataFrame(
        [("AREA # 06700", " 15.0 "), ("AREA # 10700", "s/d")], "area string, surface_km2 string"
    ).write.parquet(os.path.join(folder, "area_surfaces.parquet"))
    remote = {
        "centre_rows": ([], CENTRE_COLUMNS),
        "school_rows": ([], SCHOOL_COLUMNS),
        "census_rows": ([("r10.xlsx", 0, None, "AREA # 10800", "Lejos", None, None),
                         ("r10.xlsx", 1, None, "4", "5", "1", "1"), ("r10.xlsx", 2, None, "8", "7", "1", "2")], CENSUS_COLUMNS),
    }
    for name, (rows, columns) in remote.items():
        spark.createDataFrame(rows, "source string, row_no long, " + _strings(columns)).write.parquet(
            os.path.join(folder, f"remote_{name}.parquet")
        )
    return folder
