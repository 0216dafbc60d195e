"""Small input tables covering edge cases: nulls, blanks, duplicates, ties and malformed files.

All names, addresses and malformed text are synthetic test data.
"""

from collections.abc import Iterable, Mapping
from datetime import datetime

from erario.sources.inputs import DETAIL_CODE_COLUMNS

# Well above the IDs in the provided input tables, so the two can be combined without collisions.
FIRST_ID = 1_000_000_000

RUN_TIMESTAMPS = (
    datetime(2026, 9, 1, 7, 15),
    datetime(2026, 9, 8, 0, 0, 1),
    datetime(2026, 10, 4, 2, 30),
)

BASE_REVENUE_LINE = {
    "ano_doc": 2022,
    "mes_doc": 7,
    "nivel_gobierno": "M",
    "nivel_gobierno_nombre": "GOBIERNOS LOCALES",
    "sector": " ",
    "pliego": "",
    "sec_ejec": 900_001,
    "ejecutora": "017701",
    "ejecutora_nombre": "MUNICIPALIDAD DE ÑANDÚ",
    "departamento_ejecutora": "01",
    "departamento_ejecutora_nombre": "ALTOSUR",
    "provincia_ejecutora": "77",
    "provincia_ejecutora_nombre": "RÍO CLARO",
    "distrito_ejecutora": "01",
    "distrito_ejecutora_nombre": "ÑANDÚ",
    "fuente_financiamiento": "5",
    "fuente_financiamiento_nombre": "RECURSOS DETERMINADOS",
    "rubro": "88",
    "rubro_nombre": "IMPUESTOS",
    "tipo_recurso": "A",
    "generica": "1",
    "generica_nombre": "TRIBUTOS",
    "subgenerica": "2",
    "subgenerica_nombre": "PREDIAL",
    "subgenerica_det": "1",
    "especifica": "1",
    "especifica_det": "1",
    "monto_pia": 1000.0,
    "monto_pim": 1200.5,
    "monto_recaudado": 900.25,
    "archivo_origen": "2022-ingreso.csv",
}

BASE_ANSWER = {
    "sec_ejec": 900_001,
    "ano_aplicacion": 2022,
    "periodo": 1,
    "formulario_id": 3,
    "ano_estadistica": 2021,
    "ano_estadistica_desc": 2021,
    "mes_estadistica": 12,
    "estado_registro": "A",
    "estado": "A",
    "clasificacion": "B",
    "usuario_creacion_fecha": "2022-03-01 08:00:00",
    "usuario_fecha_envio": "2022-03-02 08:00:00",
    "correo": "Rentas@example.org",
    "ind_resol_alcal_adjunto": "A",
    "fecha_resol_alcal_adjunto": "31/12/2022 23:59:59",
    "sec_ejec_1": 900_001,
    "formulario_id_1": 3,
    "pregunta_id": 9001,
    "respuesta_id": 1,
    "respuesta_texto": " sí\n",
    "respuesta_decimal": 10.5,
    "respuesta_entero": 3.0,
    "respuesta_fecha": "1/4/2022 9:05:00",
    "estado_registro_1": "A",
}

BASE_MUNICIPALITY = {
    "anio": 2022,
    "idmunici": "017701",
    "ccdd": 1,
    "ccpp": 77,
    "ccdi": 1,
    "ubigeo": "017701",
    "departamento": "ALTOSUR",
    "provincia": "RÍO CLARO",
    "distrito": "ÑANDÚ",
    "tipomuni": 1,
    "p01_t": 5.0,
    "p01_m": 2.0,
    "p01_h": 3.0,
    "p01_nm": 1.0,
    "p61_t": 9.0,
    "p61_m": 1.0,
    "p65_1": 2.0,
}


def add_row_ids(id_column: str, rows: Iterable[Mapping]) -> list[dict]:
    """Return the rows with ascending, non-consecutive IDs in `id_column`."""
    return [{id_column: FIRST_ID + 3 * index, **row} for index, row in enumerate(rows)]


def _make_missing_value_overrides(base_row: Mapping) -> list[dict]:
    """Return a null override for each column and a whitespace-only override for each string column."""
    string_columns = [
        column for column, value in base_row.items() if isinstance(value, str)
    ]
    return [
        *({column: None} for column in base_row),
        *({column: "\t\xa0 "} for column in string_columns),
    ]


def _make_revenue_lines() -> list[dict]:
    overrides = [
        *_make_missing_value_overrides(BASE_REVENUE_LINE),
        *({column: -12.5} for column in ("monto_pia", "monto_pim", "monto_recaudado")),
        *(
            {"departamento_ejecutora": code}
            for code in ("1", " 1.0 ", "nan", "None", "26", "123")
        ),
        *({"ano_doc": year} for year in (1999, 2012, 2021, 2025, 2026, 2030)),
        *({"mes_doc": month} for month in (0, 1, 12, 13)),
        *({"nivel_gobierno": level} for level in ("E", "m", "M ")),
        *({"fuente_financiamiento": source} for source in ("1", " 5", "05", "9")),
        {"monto_pia": 0.0, "monto_pim": 0.0, "sec_ejec": 900_002},
        {"monto_pim": 800.0, "monto_recaudado": 1.0, "sec_ejec": 900_003},
        {
            "monto_pim": 64.0,
            "monto_recaudado": 96.0,
            "sec_ejec": 900_004,
            "ejecutora": "17.0",
        },
        {"monto_pim": 98_765_432_109.87, "monto_recaudado": 12_345_678_901.23},
        {"monto_pim": None, "monto_pia": -1.0, "rubro": "ABC"},
        {"monto_pim": None, "monto_pia": -1.0, "rubro": None},
        {"sec_ejec": None, "ejecutora_nombre": None, "monto_recaudado": -3.0},
        {"ano_doc": 2023, "ejecutora_nombre": " concejo de ñandú"},
        {"distrito_ejecutora_nombre": "n\N{COMBINING TILDE}andu "},
        {"distrito_ejecutora_nombre": "NANDO", "generica_nombre": "X" * 300},
        dict.fromkeys(
            ("departamento_ejecutora", "provincia_ejecutora", "distrito_ejecutora"), ""
        ),
        {**dict.fromkeys(BASE_REVENUE_LINE), "nivel_gobierno": "M"},
    ]
    unique_key_rows = [
        {
            **BASE_REVENUE_LINE,
            "subgenerica": f"s{n}",
            "monto_pim": 1100.25 + 7 * n,
            "monto_recaudado": 13.0 * n,
        }
        | override
        for n, override in enumerate(overrides)
    ]
    shared_key_rows = [
        BASE_REVENUE_LINE,
        BASE_REVENUE_LINE,
        {**BASE_REVENUE_LINE, "archivo_origen": "2023-ingreso.csv"},
        {**BASE_REVENUE_LINE, "monto_recaudado": 901.25},
        {**BASE_REVENUE_LINE, "especifica": None},
        {**BASE_REVENUE_LINE, "especifica_det": None},
    ]
    return [*shared_key_rows, *unique_key_rows, *unique_key_rows[::9]]


def _make_reissues() -> list[dict]:
    lines = [
        {
            column: value
            for column, value in line.items()
            if column not in DETAIL_CODE_COLUMNS
        }
        for line in _make_revenue_lines()
    ]
    restated = [{**line, "monto_pim": 5.55} for line in lines[::4]]
    renamed = [
        {**lines[0], "sec_ejec": 900_009, "ejecutora_nombre": name}
        for name in ("b", " ")
    ]
    reissues = add_row_ids(
        "reissue_no",
        (
            {"fecha_descarga": RUN_TIMESTAMPS[index % len(RUN_TIMESTAMPS)], **line}
            for index, line in enumerate([*lines, *restated, *renamed])
        ),
    )
    return [*reissues, *reissues[::7]]


def _make_answers() -> list[dict]:
    invalid_timestamps = (
        "0",
        "2022-02-30 10:00:00",
        "1/13/2022 1:00:00",
        "2022-03-01",
        "ayer",
    )
    overrides = [
        *_make_missing_value_overrides(BASE_ANSWER),
        *({"usuario_creacion_fecha": text} for text in invalid_timestamps),
        *(
            {column: 0}
            for column in ("sec_ejec", "pregunta_id", "periodo", "mes_estadistica")
        ),
        *({"ano_aplicacion": year} for year in (2009, 2010, 2026, 2030)),
        *({"estado": status} for status in (" i ", "I", "Z")),
        *(
            {"correo": email}
            for email in ("a@example", " a@example.org", "a@example.org\n")
        ),
        {"usuario_creacion_fecha": " 13/3/2022 2:30:00\t"},
        {"fecha_resol_alcal_adjunto": "01/01/2023 00:00:00"},
        {"respuesta_fecha": "28/2/2020 1:00:00", "ind_resol_alcal_adjunto": "P"},
        {"respuesta_decimal": -4.0, "respuesta_entero": 2_000_000.0},
        {"respuesta_decimal": 77_777.7, "respuesta_entero": -1.0},
        {"clasificacion": "e", "sec_ejec_1": 7, "ano_estadistica": 2031},
        dict.fromkeys(BASE_ANSWER),
    ]
    unique_key_rows = [
        {
            **BASE_ANSWER,
            "sec_ejec": 900_001 + n,
            "sec_ejec_1": 900_001 + n,
            "respuesta_decimal": n / 4,
        }
        | override
        for n, override in enumerate(overrides)
    ]
    return [
        BASE_ANSWER,
        BASE_ANSWER,
        {**BASE_ANSWER, "estado": "a"},
        *unique_key_rows,
        *unique_key_rows[::9],
    ]


def _make_municipalities() -> list[dict]:
    overrides = [
        *_make_missing_value_overrides(BASE_MUNICIPALITY),
        *({"ubigeo": key} for key in ("17701", " 17790.0", "XX", "nan", "0177011")),
        *({"tipomuni": municipality_type} for municipality_type in (0, 3, 9)),
        {"anio": 2021},
        {"anio": 2023, "idmunici": "-4"},
        {"ccdd": 26},
        {"ccdi": 100, "ubigeo": None},
        {"distrito": " nandi"},
        {"p01_t": 6.0},
        {"p01_m": -2.0, "p65_1": -1.0},
        dict.fromkeys(BASE_MUNICIPALITY),
    ]
    unique_key_rows = [
        {
            **BASE_MUNICIPALITY,
            "ccdi": n,
            "ubigeo": f"0177{n:02d}",
            "distrito": f"VALLE {n}",
        }
        | override
        for n, override in enumerate(overrides, start=2)
    ]
    resubmissions = [
        {**BASE_MUNICIPALITY, "p01_nm": None},
        {**BASE_MUNICIPALITY, "p01_nm": None, "p61_t": 1.0},
    ]
    return [BASE_MUNICIPALITY, BASE_MUNICIPALITY, *resubmissions, *unique_key_rows]


_REVENUE_FILE = (
    "\N{BYTE ORDER MARK} Monto_PIM ,ANO_DOC,rubro,EJECUTORA_NOMBRE,NOTA\r\n"
    '12.5,2022,07,"ÑANDÚ, ""EL ALTO""",x\r\n'
    "\r\n"
    '"1,250.75", 2022.0 ,"",,\r\n'
    "12d,99999999999, ,nan,\r\n"
    "1,2022\r\n"
    "-0.5,2022.5,1,a,b,c\n"
    "1e3, ,1,last line without an ending,"
)
_REGISTRY_FILE = (
    "{};Ubigeo;ccdd;Distrito;P01_T\n2022;010101;1;ÑANDÚ;5\n2022;10101.0;x;;\n2022;1\n"
)
_SURVEY_FILE = (
    "PREGUNTA_ID,RESPUESTA_TEXTO,RESPUESTA_FECHA,USUARIO_CREACION_FECHA\n"
    '1,"\xa0",0,2022-03-13 02:30:00\n'
    "2, sí , 1/2/2022 3:04:05 ,2022-02-30 00:00:00\n"
)

# Each entry is (source, file name, contents across the three runs). None marks a failed
# download, and a shorter list means that later runs did not attempt the download.
_FILES = [
    ("revenue", "2022 año.csv", [b"ANO_DOC\n1\n", _REVENUE_FILE.encode(), None]),
    (
        "revenue",
        "2021.csv",
        ["ANO_DOC,RUBRO_NOMBRE\n2021,CONTRIBUCIÓN\n".encode("latin-1")] * 3,
    ),
    (
        "revenue",
        "header.csv",
        [b"ANO_DOC,MES_DOC\n", b"ANO_DOC\n", b"ANO_DOC,MES_DOC\n"],
    ),
    ("revenue", "empty.csv", [None, b"", b""]),
    ("revenue", "page.csv", [b"<html>\n<p>503</p>\n</html>"]),
    ("revenue", "failing.csv", [None, None]),
    ("revenue", "never.csv", []),
    ("registry", "padron.csv", [_REGISTRY_FILE.format("Año").encode("latin-1")]),
    ("registry", "garbled.csv", [_REGISTRY_FILE.format("AÃ±o").encode()]),
    ("registry", "yearless.csv", [_REGISTRY_FILE.format("Periodo").encode()]),
    ("survey", "respuestas.csv", [_SURVEY_FILE.encode(), None, _SURVEY_FILE.encode()]),
]


def _make_resources() -> list[dict]:
    return [
        {
            "nombre_fuente": source,
            "nombre_recurso": filename.removesuffix(".csv"),
            "categoria": "anio=2022",
            "tipo_recurso": "data",
            "formato": "csv",
            "anio": int(filename[:4]) if filename[:4].isdigit() else None,
            "url": f"https://example.org/{source}/{filename}",
            "archivo_salida": filename,
        }
        for source, filename, _ in _FILES
    ]


def _make_downloads() -> list[dict]:
    histories = [contents for _, _, contents in _FILES]
    uncatalogued = [b"of a resource that the catalogue lacks"]
    resources = add_row_ids(
        "resource_id", ({"contents": history} for history in [*histories, uncatalogued])
    )
    return [
        {
            "resource_id": resource["resource_id"],
            "fecha_descarga": run_timestamp,
            "codigo_http": None if content is None else 200,
            "mensaje": "sin respuesta" if content is None else "ok",
            "contenido": content,
        }
        for resource in resources
        for run_timestamp, content in reversed(
            list(zip(RUN_TIMESTAMPS, resource["contents"], strict=False))
        )
    ]


_UNIT_HEADER = (
    "SEC_EJEC,ANO_APLICACION,PERIODO,CLASIFICACION,USUARIO_CREACION_FECHA,USUARIO_FECHA_ENVIO,"
    "IND_RESOL_ALCAL_ADJUNTO,FECHA_RESOL_ALCAL_ADJUNTO,ESTADO"
)
_ANSWER_FILE = (
    "SEC_EJEC,ANO_APLICACION,PERIODO,FORMULARIO_ID, pregunta_id ,RESPUESTA_ID,RESPUESTA_TEXTO,"
    "RESPUESTA_DECIMAL,RESPUESTA_ENTERO,RESPUESTA_FECHA,ESTADO_REGISTRO\n"
    "7,2022,1,3,11,1,sí,2.5,1,0,A\n"
    "7,2022,1,3,11,1,sí,2.5,1,0,A\n"
    "7,2022,1,3,12,1, ,2.5,1,0,A\n"
    "8,2022,1,3,11,1,no,2.5,1,0,A\n"
    "a short line\n"
    "9,2022,1,5,13,1,no,2.5,1,0,A\n"
)

# Each entry is (survey table, file contents across the three runs). Unit 8 is republished with an
# empty status, in a file without the email column. Unit 9 appears only in the answers file.
_SURVEY_FILES = [
    ("respuestas", ["PREGUNTA_ID\n1\n", _ANSWER_FILE, None]),
    ("respuestas", ["<html>"]),
    (
        "entidad_estado",
        [None, f"{_UNIT_HEADER}\n8,2022,1,A,x,y,P,0,\n,2022,1,A,x,y,P,0,I\n"],
    ),
    (
        "entidad_estado",
        [
            f"{_UNIT_HEADER},CORREO\n"
            "7,2022,1,B,x,y,P,0,A,a@x.example\n8,2022,1,B,x,y,P,0,A,b@x.example"
        ],
    ),
    (
        "estadistica",
        [
            "MES_ESTADISTICA,ANO_ESTADISTICA,ANO_ESTADISTICA_DESC,SEC_EJEC,ANO_APLICACION,PERIODO,"
            "FORMULARIO_ID\n1,2021,2021,7,2022,1,3\n2,2021,2021,7,2022,1,3\n3,2021,2021,8,2022,1,3"
        ],
    ),
    (
        "preguntas",
        ["ANO_APLICACION,PREGUNTA_ID,FORMULARIO_ID\n2022,11,3\n2022,12,4\n2021,13,5\n"],
    ),
    (
        "formulario",
        ["ANO_APLICACION,FORMULARIO_ID,TITULO,ESTADO_REGISTRO\n2022,3,Año,A\n"],
    ),
    ("diccionario", ["PREGUNTA_ID\n99\n"]),
]


def _make_survey_downloads() -> list[dict]:
    files = add_row_ids("resource_id", ({"tabla": table} for table, _ in _SURVEY_FILES))
    return [
        {
            **file,
            "fecha_descarga": run_timestamp,
            "contenido": text and text.encode("latin-1"),
        }
        for file, (_, contents) in zip(files, _SURVEY_FILES, strict=True)
        for run_timestamp, text in zip(RUN_TIMESTAMPS, contents, strict=False)
    ]


EDGE_CASE_TABLES = {
    "revenue_lines": add_row_ids("row_no", _make_revenue_lines()),
    "revenue_reissues": _make_reissues(),
    "survey_answers": add_row_ids("row_no", _make_answers()),
    "municipal_registry": add_row_ids("row_no", _make_municipalities()),
    "resource_catalog": add_row_ids("resource_id", _make_resources()),
    "source_downloads": add_row_ids("download_id", _make_downloads()),
    "survey_downloads": add_row_ids("download_id", _make_survey_downloads()),
}
