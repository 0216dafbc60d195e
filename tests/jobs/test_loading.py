"""Test CSV imports and survey flattening. All input files are synthetic."""

import io
import zipfile

import pytest

from erario.cli import main
from erario.plans.datasets import read_registry, read_revenue, read_survey
from erario.plans.gold.downloads import warehouse_from_downloads
from erario.plans.loading.flatten import LOOKUP_SPECS, survey_flatten_sources
from erario.plans.silver import survey
from erario.sources.folders import Location
from erario.sources.inputs import INPUT_SCHEMAS
from erario.sources.tables import read_published
from tests.odd_rows import EDGE_CASE_TABLES, RUN_TIMESTAMPS
from tests.support import collect_sorted_rows, write_input


def import_csv(input_dir, table, files, *options, encoding="utf-8"):
    for name, text in files.items():
        (input_dir / name).write_text(text, encoding)
    paths = [str(input_dir / name) for name in files]
    main(
        [
            "import-csv",
            table,
            *paths,
            "--input",
            str(input_dir),
            "--encoding",
            encoding,
            *options,
        ]
    )


def test_revenue_import_combines_yearly_files_and_rejects_overwrite(spark, tmp_path):
    files = {
        "2021.csv": "ANO_DOC,RUBRO\n2021,07\n",
        "2022.csv": "MONTO_PIM,ANO_DOC\n1.5,2022\n",
    }
    import_csv(tmp_path, "revenue_lines", files)
    revenue_df = read_revenue(spark, str(tmp_path))
    assert collect_sorted_rows(
        revenue_df, "row_no", "rubro", "monto_pim", "archivo_origen"
    ) == [
        (1, "07", None, "2021.csv"),
        (2, None, 1.5, "2022.csv"),
    ]
    with pytest.raises(FileExistsError):
        import_csv(tmp_path, "revenue_lines", files)


def test_registry_import_preserves_indicator_columns(spark, tmp_path):
    text = "Año;Ubigeo;Distrito;P01_T;P65A_1\n2022;010101;ÑANDÚ;5;ver anexo\n2022;10102;; ;7\n"
    import_csv(tmp_path, "municipal_registry", {"padron.csv": text}, encoding="latin-1")
    registry_df = read_registry(spark, str(tmp_path))
    assert collect_sorted_rows(
        registry_df, "anio", "ubigeo", "distrito", "p01_t", "p65a_1"
    ) == [
        (2022, "010101", "ÑANDÚ", 5.0, "ver anexo"),
        (2022, "10102", None, None, "7"),
    ]


def test_survey_import_preserves_line_breaks_blanks_and_raw_dates(spark, tmp_path):
    text = 'PREGUNTA_ID,RESPUESTA_TEXTO,RESPUESTA_FECHA\n1,"dos\nlíneas",0\n2, ,NA\n'
    import_csv(
        tmp_path, "survey_answers", {"respuestas.csv": text}, "--null-token", "NA"
    )
    answers_df = read_survey(spark, str(tmp_path))
    assert collect_sorted_rows(
        answers_df, "row_no", "respuesta_texto", "respuesta_fecha"
    ) == [
        (1, "dos\nlíneas", "0"),
        (3, " ", None),
    ]


def test_import_quarantines_malformed_rows_and_values(spark, tmp_path, capsys):
    text = (
        "ANO_DOC,RUBRO,MONTO_PIM,MONTO_RECAUDADO\n2022,A,1,250.75,900\n2022,B,12d,5\n"
    )
    import_csv(tmp_path, "revenue_lines", {"2022.csv": text})
    assert collect_sorted_rows(
        read_revenue(spark, str(tmp_path)), "rubro", "monto_pim"
    ) == [("B", None)]
    assert collect_sorted_rows(
        read_published(Location(spark, f"{tmp_path}/quarantine/revenue_lines"))
    ) == [
        ("2022.csv", 2, "*", "field_count", "2022,A,1,250.75,900"),
        ("2022.csv", 3, "monto_pim", "bad_number", "12d"),
    ]
    assert "1 rows, 2 problems" in capsys.readouterr().out


@pytest.fixture(scope="module")
def flattened(spark, odd_input, tmp_path_factory):
    root = Location(spark, str(tmp_path_factory.mktemp("flattened")))
    return survey_flatten_sources(spark, str(odd_input), root.path), root


def test_flatten_joins_tables_without_dropping_or_duplicating_answers(flattened):
    flattened_df, root = flattened
    assert flattened_df.dtypes == list(INPUT_SCHEMAS["survey_answers"].items())
    with_lineage_df = flattened_df.join(
        read_published(root / "loaded" / "survey_lineage"), "row_no"
    )
    suffixed_columns = ("sec_ejec_1", "formulario_id_1", "estado_registro_1")
    assert collect_sorted_rows(
        with_lineage_df,
        "line_no",
        "sec_ejec",
        *suffixed_columns,
        "mes_estadistica",
        "missing_parts",
    ) == [
        (2, 7, 7, 3, "A", 2, []),
        (3, 7, 7, 3, "A", 2, []),
        (4, 7, 7, 4, "A", 2, []),
        (5, 8, 8, 3, "A", 3, []),
        (7, 9, None, None, None, None, list(LOOKUP_SPECS)),
    ]
    quarantine_df = read_published(root / "quarantine" / "survey_tables")
    assert collect_sorted_rows(quarantine_df, "reason", "raw_value") == [
        ("field_count", "a short line"),
        ("no_header", "<html>"),
    ]


def test_missing_column_is_filled_from_earlier_file_but_empty_cell_stays_null(
    flattened,
):
    republished_df = flattened[0].filter("sec_ejec = 8")
    assert collect_sorted_rows(republished_df, "clasificacion", "correo", "estado") == [
        ("A", "b@x.example", None)
    ]


@pytest.mark.parametrize(
    ("tier", "incomplete"),
    [
        (survey.clean_simple, []),
        (survey.clean_repair, [(8, 11), (9, 13)]),
        (survey.clean_audited, []),
    ],
)
def test_each_tier_keeps_valid_flattened_answers_and_drops_duplicates(
    flattened, tier, incomplete
):
    actual = collect_sorted_rows(tier(flattened[0]).rows, "sec_ejec", "pregunta_id")
    assert actual == [(7, 11), (7, 12), *incomplete]


def build_zip(members: dict[str, str]) -> bytes:
    with zipfile.ZipFile(buffer := io.BytesIO(), "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def test_builds_gold_with_row_lineage_from_csv_and_zip_downloads(
    spark, folder, tmp_path
):
    revenue = (
        "ANO_DOC,NIVEL_GOBIERNO,SEC_EJEC,RUBRO,DEPARTAMENTO_EJECUTORA,PROVINCIA_EJECUTORA,"
        "DISTRITO_EJECUTORA,MONTO_PIM\n"
    )
    registry = "Año;Ubigeo;ccdd;Distrito\n"
    members = {
        "notes.txt": f"{registry}2022;010103;1;not a table",
        "z.CSV": f"{registry}2022;010101;1;second\n2022;010102;1;first member",
        "a.csv": f"{registry}2022;010102;1;second member",
    }
    files = [
        (
            2,
            "revenue",
            "csv",
            f"{revenue}2022,M,7,1,1,1,1,30\n2022,M,8,1,1,1,2,\n".encode(),
        ),
        (1, "revenue", "csv", f"{revenue}2022,M,5,1,1,1,1,999\n".encode()),
        (
            1,
            "revenue",
            "csv",
            f"{revenue}short\n2022,M,7,1,1,1,1,10\n2022,M,6,2,1,1,3,4".encode(),
        ),
        (3, "registry", "csv", f"{registry}2022;10101;1;first".encode()),
        (4, "registry", "zip", build_zip(members)),
        (5, "registry", "zip", build_zip({"cut.csv": members["notes.txt"]})[:-30]),
    ]
    catalog = {
        resource_id: {
            "resource_id": resource_id,
            "nombre_fuente": source,
            "formato": file_format,
        }
        for resource_id, source, file_format, _ in files
    }
    downloads = [
        {
            "download_id": i,
            "resource_id": resource_id,
            "fecha_descarga": RUN_TIMESTAMPS[0],
            "contenido": data,
        }
        for i, (resource_id, _, _, data) in enumerate(files)
    ]
    write_input(tmp_path, "resource_catalog", list(catalog.values()))
    write_input(tmp_path, "source_downloads", downloads)
    write_input(tmp_path, "survey_downloads", EDGE_CASE_TABLES["survey_downloads"])

    gold_df = warehouse_from_downloads(spark, str(tmp_path), folder.path)
    assert (
        gold_df.columns[:3] == ["resource_id", "line_no", "ano_doc"]
        and len(gold_df.columns) == 42
    )
    columns = ("resource_id", "line_no", "monto_pim", "distrito", "survey_respuestas")
    assert collect_sorted_rows(gold_df, *columns) == [
        (1, 3, 10, "FIRST", 2),
        (1, 4, 4, None, None),
        (2, 3, 20, "FIRST MEMBER", 1),
    ]
    quarantine_df = read_published(folder / "quarantine" / "registry_sources")
    assert collect_sorted_rows(quarantine_df, "resource_id", "reason") == [
        (5, "bad_archive")
    ]
