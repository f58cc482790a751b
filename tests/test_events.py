"""Property figures on rows worked out by hand."""

from regiolens.plans.events import property_figures


def test_property_figures(spark):
    texts = [
        ("click", '{"k": 3}'), ("click", '{"k":5.5, "on" : true}'), ("click", '{"k":"7","on":null}'), ("click", '{"k":1} x'),
        ("click", '{"k":1},{"k":2}'), ("click", "[1]"), ("click", ""), ("click", "{}"), ("click", None), ("view", None),
        (None, '{"K":-1e3,"":{"k":1}}'), (None, "{'k':1}"), ("click", '{"k": 3}'),
    ]
    rows = [(n, *t) for n, t in enumerate(texts)] + [(0, *texts[0])]
    got = {tuple(r) for r in property_figures(spark.createDataFrame(rows, "event_id long, event_type string, props string")).collect()}
    assert got == {
        ("click", "k", 4, 3, 3.0, 5.5, 11.5 / 3), ("click", "on", 2, 0, None, None, None), ("click", None, 4, 0, None, None, None),
        ("view", None, 0, 0, None, None, None), (None, "K", 1, 1, -1000.0, -1000.0, -1000.0), (None, "", 1, 0, None, None, None),
        (None, None, 1, 0, None, None, None),
    }
    assert property_figures(spark.createDataFrame([], "event_id long, event_type string, props string")).collect() == []
