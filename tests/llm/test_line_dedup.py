from tallyhouse.llm import queries, sql
from tallyhouse.llm.line_dedup import drop_common_lines
from tests.support.compare import assert_same_rows, collect_sorted_tuples


def test_report_matches_sql(spark, data_dir, stated):
    assert_same_rows(queries.common_lines(spark, data_dir), stated(sql.COMMON_LINES))


def test_line_normalization_threshold_and_edge_case_rows(documents):
    rows = [
        (1, "Menu\nÉcole\n\nfirst\nmenu"),
        (2, " MENU\r\nécole\n\ntwice"),
        (3, "menu\x0b"),
        (4, "twice\ntwice\n\nÉcole\n menu"),
        (4, "twice\ntwice\n\nÉcole\n menu"),
        (5, None),
        (6, ""),
        (None, "own\nmenu\n"),
    ]
    result_df = drop_common_lines(documents(rows), min_documents=3)
    assert collect_sorted_tuples(
        result_df, "doc_id", "dropped_lines", "kept_text", "note"
    ) == [
        (None, [1], "own\n", "extra"),
        (1, [0, 4], "École\n\nfirst", "extra"),
        (2, [0], "école\n\ntwice", "extra"),
        (3, [0], "", "extra"),
        (4, [], rows[3][1], "extra"),
        (4, [], rows[3][1], "extra"),
        (5, [], "", "extra"),
        (6, [], "", "extra"),
    ]


def test_document_with_many_lines(documents):
    unique_lines = [f"line {i}" for i in range(100_000)]
    result_df = drop_common_lines(
        documents(["\nshared\n".join(unique_lines), "shared"]), min_documents=2
    )
    assert collect_sorted_tuples(result_df, "doc_id", "kept_text") == [
        (0, "\n".join(unique_lines)),
        (1, ""),
    ]


def test_materialized_line_hashes_are_not_recomputed(documents, capsys):
    drop_common_lines(documents(["one\ntwo", "two"])).explain("formatted")
    plan = capsys.readouterr().out
    assert "line_hash" in plan and "sha2" not in plan


def test_empty_table(documents):
    assert drop_common_lines(documents([])).select("kept_text").collect() == []
