"""Test preference pair formatting against hand-computed results. All chat turns are synthetic."""

from __future__ import annotations

from raincheck.llm.preferences import ChatTemplate, format_preferences, format_sides
from tests.llm.corpus import add_conflicting_columns

COMPACT_TEMPLATE = ChatTemplate(
    "<", ":", ">", "|", trained_roles=("a",), missing_role="?"
)
LONG_TEXT = "é😀" * 200_000

# Chosen and rejected turns by conversation ID. Each turn is written as "<role> <text>".
PAIRS = {
    1: [["s rules", "u hi", answer, "u more", "a 😀"] for answer in ("a yes", "a no")],
    2: (["u hi", "a same"], ["u hi", "a same"]),
    3: (["u hi", "a alone"], []),
    4: (["u hi", "a one", "u and", "a two"], ["u hi", "a one"]),
    5: (["a first"], ["a other"]),
    6: (["u hi", f"a {LONG_TEXT}"], ["u hi", f"a {LONG_TEXT}."]),
}


def turns(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return add_conflicting_columns(spark.createDataFrame(rows, schema))


def formatted(spark, **options):
    rows_by_side = (
        [
            (conv_id, n, *turn.split(" "))
            for conv_id in PAIRS
            for n, turn in enumerate(PAIRS[conv_id][side])
        ]
        for side in (0, 1)
    )
    return format_preferences(
        *(turns(spark, rows[::-1]) for rows in rows_by_side),
        COMPACT_TEMPLATE,
        **options,
    )


def get_loss_mask_segments(row, side: str) -> list[str]:
    return [row[side][start:end] for start, end in row[f"{side}_mask"]]


def test_shared_turns_form_prompt_and_loss_mask_covers_only_answers(spark):
    result_df = formatted(spark)
    rows = {row.conv_id: row for row in result_df.collect()}
    assert {
        conv_id: (row.status, row.shared_turns, row.prompt)
        for conv_id, row in rows.items()
    } == {
        1: ("ok", 2, "<s:rules>|<u:hi>|"),
        2: ("identical", 2, "<u:hi>|<a:same>|"),
        3: ("unpaired", 0, ""),
        4: ("no_answer", 2, "<u:hi>|<a:one>|"),
        5: ("ok", 0, ""),
        6: ("ok", 1, "<u:hi>|"),
    }
    assert rows[1].chosen == "<a:yes>|<u:more>|<a:😀>|"
    assert rows[1].rejected == "<a:no>|<u:more>|<a:😀>|"
    assert get_loss_mask_segments(rows[1], "chosen") == ["yes>", "😀>"]
    assert get_loss_mask_segments(rows[1], "rejected") == ["no>", "😀>"]
    assert (get_loss_mask_segments(rows[4], "chosen"), rows[4].rejected) == (
        ["two>"],
        "",
    )
    assert get_loss_mask_segments(rows[6], "rejected") == [f"{LONG_TEXT}.>"]


def test_concatenated_pages_match_unpaginated_output(spark):
    pages = sorted(formatted(spark, page_turns=2).collect())
    assert len(pages) == 9
    for expected in formatted(spark).collect():
        conv_pages = [page for page in pages if page.conv_id == expected.conv_id]
        assert {page.status for page in conv_pages} == {expected.status}
        for column in ("prompt", "chosen", "rejected"):
            assert "".join(page[column] for page in conv_pages) == expected[column]
        assert sum(
            (get_loss_mask_segments(page, "chosen") for page in conv_pages), []
        ) == get_loss_mask_segments(expected, "chosen")


def test_plan_reuses_exchange_and_has_no_python_udfs(spark, tmp_path):
    turns(spark, [(1, 0, "u", "hi")]).write.parquet(str(tmp_path / "turns"))
    turns_df = spark.read.parquet(str(tmp_path / "turns"))
    result_df = format_preferences(turns_df, turns_df)
    result_df.collect()
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in plan and "Python" not in plan and "Arrow" not in plan


def test_handles_nulls_ties_and_duplicate_rows(spark):
    shared_turns = [
        (1, None, None, "first"),
        (1, 0, "u", "b"),
        (1, 0, "u", "a"),
        (None, 0, "u", "lost"),
    ]
    chosen_df = turns(spark, [*shared_turns, *shared_turns, (1, 1, "a", None)])
    (row,) = format_preferences(
        chosen_df, turns(spark, [*shared_turns, (1, 7, "a", "x")]), COMPACT_TEMPLATE
    ).collect()
    assert (row.prompt, row.chosen, row.rejected) == (
        "<?:first>|<u:a>|<u:b>|",
        "<a:>|",
        "<a:x>|",
    )
    assert get_loss_mask_segments(row, "chosen") == [">"]


def test_formats_both_sides_from_single_table(spark):
    question = [(1, 0, "u", "hi", side) for side in ("chosen", "rejected")]
    answers = [(1, 1, "a", "yes", "chosen"), (1, 1, "a", "no", "rejected")]
    invalid_side_rows = [(1, 2, "a", "lost", None), (2, 0, "a", "lost", "tied")]
    schema = "conv_id long, turn long, role string, text string, side string"
    turns_df = add_conflicting_columns(
        spark.createDataFrame(question + answers + invalid_side_rows, schema)
    )
    (row,) = format_sides(turns_df, COMPACT_TEMPLATE).collect()
    assert (row.prompt, row.chosen, row.rejected) == ("<u:hi>|", "<a:yes>|", "<a:no>|")


def test_empty_input_returns_no_rows(spark):
    assert format_preferences(turns(spark, []), turns(spark, [])).collect() == []
