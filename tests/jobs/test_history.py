"""Test that incremental merges are idempotent and keep surrogate keys stable."""

from erario.plans.history.entities import entity_dimension_merge
from tests.odd_rows import BASE_REVENUE_LINE, EDGE_CASE_TABLES, RUN_TIMESTAMPS
from tests.support import collect_sorted_rows, write_input

REISSUES = EDGE_CASE_TABLES["revenue_reissues"]


def test_entity_merge_preserves_surrogate_keys_and_latest_names(
    spark, folder, tmp_path
):
    def merge_batch(batch_name, *updates):
        rows = [
            {
                **REISSUES[0],
                "fecha_descarga": timestamp,
                "sec_ejec": entity,
                "ejecutora_nombre": name,
            }
            for timestamp, entity, name in updates
        ]
        initial_row = {
            **BASE_REVENUE_LINE,
            "row_no": 1,
            "sec_ejec": 50,
            "ejecutora_nombre": "first",
        }
        write_input(tmp_path / batch_name, "revenue_lines", [initial_row])
        write_input(tmp_path / batch_name, "revenue_reissues", rows)
        merged_df = entity_dimension_merge(
            spark, str(tmp_path / batch_name), folder.path
        )
        return collect_sorted_rows(
            merged_df, "id_entidad", "sec_ejec", "ejecutora_nombre", "status"
        )

    first_batch = [(RUN_TIMESTAMPS[1], 50, "newest"), (RUN_TIMESTAMPS[1], 70, "added")]
    first_result = merge_batch("first", *first_batch)
    assert first_result == [
        (-1, None, "No Especificado", "unchanged"),
        (1, 50, "NEWEST", "updated"),
        (2, 70, "ADDED", "inserted"),
    ]
    assert merge_batch("again", *first_batch) == first_result
    late_result = merge_batch(
        "late",
        (RUN_TIMESTAMPS[0], 50, "older"),
        (RUN_TIMESTAMPS[2], 70, " "),
        (RUN_TIMESTAMPS[0], 10, "low code"),
    )
    assert late_result == [*first_result, (3, 10, "LOW CODE", "inserted")]
