"""Main text of pages, the field behind it, and tool-call linking; all input is made up for the test."""

from __future__ import annotations

import itertools

import numpy as np

from reportkit.llm import crf, pages, tool_calls


def test_field_agrees_with_enumeration():
    rng = np.random.default_rng(0)
    model = crf.Model(np.zeros((1, 3)), rng.normal(size=(3, 3)), rng.normal(size=3))
    scores, first = rng.normal(size=(11, 3)), np.array([1, 0, 0, 0, 1, 1, 0, 0, 0, 0, 0], bool)
    chance, labels = crf.posteriors(model, scores, first), crf.best_labels(model, scores, first)
    for a, b in ((0, 4), (4, 5), (5, 11)):
        total, best = np.zeros((b - a, 3)), (-np.inf, ())
        for y in itertools.product(range(3), repeat=b - a):
            value = model.start[y[0]] + sum(scores[a + i, k] for i, k in enumerate(y)) + sum(model.transitions[p] for p in zip(y, y[1:]))
            best = max(best, (value, y))
            total[range(b - a), y] += np.exp(value)
        assert np.allclose(total / total.sum(1, keepdims=True), chance[a:b]) and tuple(labels[a:b]) == best[1]


def test_head_without_end_tag():
    for page in ("<html><head><title>T</title><meta charset=x><p>One <b>two</b></p>", "<head><title>T</title><b>One</b> two",
                 "<head><style>p {}</style> One two", "<head><script>x</script></head><body>One two"):
        assert [b.text for b in pages.blocks(page)] == ["One two"]


def test_main_text(spark):
    reader = pages.train()
    unseen = pages.labelled_pages(60, seed=99)
    want = ["\n".join(b.text for b in pages.blocks(p, "data-main") if b.main) for p in unseen]
    assert sum(a == b for a, b in zip(pages.main_texts(unseen, reader), want)) >= 57
    rows = spark.createDataFrame([(1, None, None), (2, "u", ""), (3, "u", "<nav><a>Home</a></nav><article><p>A &amp;  b<p>c</article><footer>f</footer>")],
                                 "page_id long, url string, html string")
    assert [(r.text, r.n_chars) for r in pages.extract_pages(rows, reader).orderBy("page_id").collect()] == [("", 0), ("", 0), ("A & b\nc", 7)]


def test_tool_calls(spark):
    schema = "conv_id long, turn int, role string, text string, call_id string, tool string, arguments string, after string"
    events = spark.createDataFrame([
        (1, 0, "user", "hi", None, None, None, None), (1, 1, "tool", "4", "a", None, None, None),
        (1, 2, "assistant", None, "a", "add", '{"y":2, "x":1}', None), (1, 3, "assistant", None, "b", "add", '{"x":"1"}', None),
        (1, 4, "tool", "?", "c", None, None, None), (None, None, None, None, None, None, None, None)], schema)
    tools = {"add": {"properties": {"x": {"type": "integer"}, "y": {"type": "integer"}}, "required": ["x"]}}
    rows = tool_calls.link_calls(events, tools).where("conv_id = 1").orderBy("place").collect()
    assert [(r.turn, r.status) for r in rows] == [(0, None), (2, "ok"), (1, "ok"), (3, "x is not of type integer"), (4, "no call")]
    assert rows[1].message == '{"arguments":{"x":1,"y":2},"call_id":"a","role":"assistant","tool":"add"}'
    assert tool_calls.link_calls(events.limit(0), tools).count() == 0


def test_calls_follow_whole_chains(spark):
    links = {
        1: [("z", 0, None), ("a", 5, "z"), ("b", 1, "a"), ("c", 3, "b")],
        2: [("a", 4, None), ("b", 3, "a"), ("c", 2, "b"), ("d", 1, "c"), ("e", 0, "d")],
        3: [("a", 0, "b"), ("b", 1, "c"), ("c", 2, "a"), ("d", 3, "e"), ("e", 4, "b"), ("f", 5, "f"), ("g", 6, "gone")],
    }
    events = spark.createDataFrame([(c, t, "assistant", None, i, "add", "{}", after) for c, calls in links.items() for i, t, after in calls],
                                   "conv_id long, turn int, role string, text string, call_id string, tool string, arguments string, after string")
    rows = tool_calls.link_calls(events, {"add": {}}).orderBy("conv_id", "place").collect()
    assert ["".join(r.call_id for r in rows if r.conv_id == c) for c in links] == ["zabc", "abcde", "abcedfg"]


def test_arguments_are_checked_inside():
    schema = {"properties": {"unit": {"type": "string", "enum": ["m", "km"]}, "at": {"type": "array", "items": {"type": "integer"}},
                             "to": {"type": "object", "properties": {"x": {"type": "number"}}, "required": ["x"]}}}
    found = [tool_calls.problem(a, schema)[1] for a in (
        '{"unit":"m","at":[1,2],"to":{"x":1.5}}', '{"unit":"mile"}', '{"at":[1,"2"]}', '{"to":{}}', '{"to":{"x":"1"}}', '{"to":{"x":1,"y":2}}', '{"on":1}')]
    assert found == [None, "unit is not one of its values", "at[1] is not of type integer", "missing to.x", "to.x is not of type number",
                     "unexpected to.y", "unexpected on"]


def test_odd_arguments_stop_nothing(spark):
    # Made up for the test: half a surrogate pair, numbers that JSON lacks, very deep nesting, an unknown type.
    given = ['{"a":"\\ud800"}', '{"a":NaN}', '{"a":1e999}', '{"a":' + "[" * 200_000 + "]" * 200_000 + "}", '{"\\udfff":1}']
    events = spark.createDataFrame([(1, i, "assistant", None, f"c{i}", "add", a, None) for i, a in enumerate(given)],
                                   "conv_id long, turn int, role string, text string, call_id string, tool string, arguments string, after string")
    rows = tool_calls.link_calls(events, {"add": {"properties": {"a": {}}}}).orderBy("turn").collect()
    assert [r.status for r in rows] == ["no result", "arguments are not JSON", "arguments are not JSON",
                                        "arguments are nested too deeply", "unexpected \\udfff"]
    assert "\\ud800" in rows[0].message
    assert tool_calls.problem('{"a":1}', {"properties": {"a": {"type": "odd"}}})[1] == "a is not of type odd"
