"""The conversations here are made up for the tests."""

from ridgeline.llm import preferences


def test_prompt_completions_and_spans(spark):
    u, a, b = ("user", "Hi"), ("assistant", "Hello"), ("assistant", "No é")
    cases = [([u, a, u, b], [u, a, u, a, u]), ([u, a], [u, a]), ([u], [u, a]), (None, [u]), ([], None), ([(None, None)], [("", "")]), ([a], [b]),
             ([("assistant", "x" * 100_000)], [a])]
    pairs = spark.createDataFrame([(i, "kept", "lost", *c) for i, c in enumerate(cases)],
                                  f"id int, note string, prompt string, chosen {preferences.TURNS}, rejected {preferences.TURNS}")
    rows = preferences.format_preferences(pairs).orderBy("id").collect()
    assert rows[0].asDict()["note"] == "kept"
    for r, (chosen, rejected) in zip(rows, cases):
        sides = [[(role or "", text or "") for role, text in side or []] for side in (chosen, rejected)]
        n = 0
        while n < min(map(len, sides)) and sides[0][n] == sides[1][n]:
            n += 1
        assert r["prompt"] == "".join(f"<|{x}|>\n{t}\n" for x, t in sides[0][:n])
        for name, side in zip(("chosen", "rejected"), sides):
            assert r[name] == "".join(f"<|{x}|>\n{t}\n" for x, t in side[n:])
            assert [r[name][s["start"]:s["end"]] for s in r[f"{name}_spans"]] == [t + "\n" for x, t in side[n:] if x == "assistant"]
    assert preferences.format_preferences(pairs.limit(0)).count() == 0
