"""Prompts hold the common turns, completions the rest, and only answers are trained on."""

from attrition_lens.llm.preferences import format_preferences, gather_turns

TURNS = "array<struct<role: string, text: string>>"
# Made up for the test.
A, B, C, D = ("user", "Hi"), ("assistant", "Hello"), ("assistant", "Go away"), ("user", "Why?")


def render(turns):
    return "".join(f"<|{r or ''}|>\n{t or ''}<|end|>\n" for r, t in turns)


def test_pairs(spark):
    pairs = [([A, B], [A, C], 1), ([A, B, D, B], [A, B, D], 3), ([A], [A], 1), ([], [A], 0), (None, None, 0), ([B, A], [A, B], 0),
             ([(None, "x"), B], [("", "x"), C], 1), ([("user", "long " * 40_000), B], [("user", "long " * 40_000), C], 1)]
    df = spark.createDataFrame([(i, c, r, "own") for i, (c, r, _) in enumerate(pairs)],
                               f"pair_id int, chosen {TURNS}, rejected {TURNS}, prompt string")
    rows = {r.pair_id: r for r in format_preferences(df).collect()}
    assert len(rows) == len(pairs)
    for i, (chosen, rejected, common) in enumerate(pairs):
        assert rows[i].prompt_turns == common and rows[i].prompt == render((chosen or [])[:common])
        for turns, pieces in ((chosen, rows[i].chosen_completion), (rejected, rows[i].rejected_completion)):
            rest = (turns or [])[common:]
            assert "".join(p.text for p in pieces) == render(rest)
            assert [p.text for p in pieces if p.trained] == [f"{t}<|end|>\n" for r, t in rest if r == "assistant"]
    assert format_preferences(df.limit(0)).count() == 0


def test_turns_are_put_in_order(spark):
    rows = spark.createDataFrame([(1, 1, *B), (1, 0, *A), (2, 0, *D)], "conv_id int, turn int, role string, text string")
    found = {r.conv_id: [tuple(t) for t in r.turns] for r in gather_turns(rows, "conv_id", "turn").collect()}
    assert found == {1: [A, B], 2: [D]}
