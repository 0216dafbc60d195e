"""Synthetic rows for each dataset and hand-computed expected results for each job.

The rows are chosen so that the result depends on the order of the cleaning steps.
"""

from erario.operators.rules import DIMENSIONS
from erario.sources.inputs import DETAIL_CODE_COLUMNS
from tests.odd_rows import (
    BASE_ANSWER,
    BASE_REVENUE_LINE,
    BASE_MUNICIPALITY,
    RUN_TIMESTAMPS,
)


def _make_revenue_line(entity, year, month, pia, pim, collected, **overrides) -> dict:
    key = {
        "sec_ejec": entity,
        "ano_doc": year,
        "mes_doc": month,
        "archivo_origen": f"{year}.csv",
    }
    amounts = {"monto_pia": pia, "monto_pim": pim, "monto_recaudado": collected}
    if entity == 2:
        key |= {"distrito_ejecutora": "2", "fuente_financiamiento": "1", "rubro": "07"}
    return BASE_REVENUE_LINE | key | amounts | overrides


def _make_municipality(code: int, name: str, **overrides) -> dict:
    keys = dict.fromkeys(("ubigeo", "idmunici"), f"0177{code:02d}")
    return (
        BASE_MUNICIPALITY
        | keys
        | {"ccdi": code, "distrito": name, "tipomuni": 2}
        | overrides
    )


def _make_answer(
    entity: int, question_id: int, value: float | None, **overrides
) -> dict:
    key = {"sec_ejec": entity, "sec_ejec_1": entity, "pregunta_id": question_id}
    return BASE_ANSWER | key | {"respuesta_decimal": value} | overrides


def _make_reissue(reissue_no: int, line: dict) -> dict:
    non_detail_fields = {
        name: value for name, value in line.items() if name not in DETAIL_CODE_COLUMNS
    }
    return {
        "reissue_no": reissue_no,
        "fecha_descarga": RUN_TIMESTAMPS[0],
        **non_detail_fields,
    }


def _make_numbered_rows(rows_by_number: dict[int, dict]) -> list[dict]:
    return [{"row_no": row_no, **row} for row_no, row in rows_by_number.items()]


TABLES = {
    "revenue_lines": _make_numbered_rows(
        {
            1: _make_revenue_line(1, 2022, 1, 100, 200, 150),
            2: _make_revenue_line(1, 2022, 1, 100, 200, 150, archivo_origen="2023.csv"),
            3: _make_revenue_line(1, 2022, 1, 100, 200, 50, especifica="2"),
            4: _make_revenue_line(1, 2022, 2, 100, None, None),
            5: _make_revenue_line(1, 2022, 3, 300, 200, -10),
            6: _make_revenue_line(2, 2022, 1, 100, 100, 40),
            7: _make_revenue_line(2, 2023, 1, 100, 100, 160),
            8: _make_revenue_line(2, 2023, 13, 100, 9000, 100),
            9: _make_revenue_line(
                None, 2022, 1, 0, 100, 100, departamento_ejecutora=None
            ),
            10: _make_revenue_line(1, 2027, 1, 100, 200, 100),
            11: _make_revenue_line(3, 2022, 1, 100, 100, 100, nivel_gobierno="E"),
            12: _make_revenue_line(1, 2022, 4, 100, 100, 80, fuente_financiamiento="9"),
        }
    ),
    "municipal_registry": _make_numbered_rows(
        {
            1: _make_municipality(1, " ñandú", ubigeo="17701", tipomuni=1),
            2: _make_municipality(1, " ñandú", ubigeo="17701", tipomuni=1),
            3: _make_municipality(2, "VALLE", ubigeo="XX", tipomuni=9),
            4: _make_municipality(3, "LOMA", ubigeo="017704", p01_t=6.0),
            5: _make_municipality(5, "PAMPA", provincia=None),
            6: _make_municipality(6, "PLAYA", anio=2021),
        }
    ),
    "survey_answers": _make_numbered_rows(
        {
            1: _make_answer(1, 1, 10),
            2: _make_answer(1, 1, 10),
            3: _make_answer(1, 1, 30, estado=" i "),
            4: _make_answer(2, 1, None),
            5: _make_answer(3, 1, -5),
            6: _make_answer(1, 2, 20, clasificacion="C"),
            7: _make_answer(1, 2, 40),
            8: _make_answer(2, 2, 5000, sec_ejec_1=9),
            9: _make_answer(3, 2, 50, ano_aplicacion=2009),
        }
    ),
    "revenue_reissues": [
        *[_make_reissue(1, _make_revenue_line(1, 2022, 1, 1, 1, 1))] * 2,
        _make_reissue(2, _make_revenue_line(5, 2022, 14, 1, -1, 1)),
        _make_reissue(
            3,
            _make_revenue_line(
                None, 2022, 1, 1, 1, 1, distrito_ejecutora="09", rubro="99"
            ),
        ),
    ],
}

_UNSPECIFIED = "No Especificado"
_PROVINCE = ("ALTOSUR", "RÍO CLARO")


def _expected_problems_by_dimension(*problem_counts: int) -> tuple[str, list[tuple]]:
    return "dimension problems", list(zip(DIMENSIONS, problem_counts, strict=True))


def _expected_audit_log(rules: str, **count_overrides: int) -> tuple[str, list[tuple]]:
    steps = enumerate(rules.split(), start=1)
    return "step rule affected_rows", [
        (n, rule, count_overrides.get(rule, 1)) for n, rule in steps
    ]
