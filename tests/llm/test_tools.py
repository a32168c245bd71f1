import json

from eventkit.llm import tools

SCHEMAS = {"search": {"query": "string", "limit": "bigint?"}, "add": {"a": "bigint", "b": "bigint"}}


def call(conv, turn, call_id, name="search", **arguments):
    return (conv, turn, "call", json.dumps({"id": call_id, "name": name, "arguments": arguments}))


def result(conv, turn, call_id, content):
    return (conv, turn, "result", json.dumps({"content": content, "id": call_id}))


def linked(spark, rows):
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    return {(r.conv_id, r.call_id): r for r in tools.link_tool_calls(messages, SCHEMAS).collect()}


# All messages are made up for the tests.
def test_calls_meet_their_results(spark):
    found = linked(
        spark,
        [
            call(1, 0, "x", query="q", limit=3),
            result(1, 5, "x", {"z": 1, "a": [1, {"d": None, "c": "é\n"}]}),
            result(1, 9, "x", "too late"),
            call(1, 7, "x", query="a repeated id"),
            call(2, 0, "x", query="no answer"),
            result(2, 1, "y", "no call"),
            (1, 2, "user", "hello"),
            (1, 3, "call", "not json"),
            (1, 3, "call", None),
            (None, 3, "call", '{"id": "z"}'),
            (1, 4, "call", '{"name": "search"}'),
        ],
    )
    assert {key: row.status for key, row in found.items()} == {(1, "x"): "linked", (2, "x"): "unanswered", (2, "y"): "orphan"}
    assert found[1, "x"].call_turn == 0 and found[1, "x"].result_turn == 5
    assert found[1, "x"].json == '{"arguments":{"limit":3,"query":"q"},"id":"x","name":"search","result":{"a":[1,{"c":"é\\n","d":null}],"z":1}}'


def test_arguments_are_checked(spark):
    rows = [
        call(1, 0, "fits", "add", a=1, b=2),
        call(1, 1, "types", "add", a="1", b=2.5),
        call(1, 2, "names", "add", a=1, c=2),
        call(1, 3, "tool", "open"),
        call(1, 4, "reference", "add", a={"result_of": "fits"}, b=1),
        call(1, 5, "optional", query="q"),
        (1, 6, "call", '{"id": "shape", "name": "add", "arguments": [1, 2]}'),
        (1, 7, "call", '{"id": "none", "name": "add"}'),
    ]
    errors = {key[1]: row.errors for key, row in linked(spark, rows).items()}
    assert errors == {
        "fits": [],
        "types": ["a is not bigint", "b is not bigint"],
        "names": ["b is missing", "c is not expected"],
        "tool": ["unknown tool"],
        "reference": [],
        "optional": [],
        "shape": ["arguments are not an object"],
        "none": ["arguments are not an object"],
    }


def test_calls_follow_those_they_use(spark):
    use = lambda *ids: {f"k{n}": {"result_of": i} for n, i in enumerate(ids)}
    rows = [
        call(1, 0, "d", **use("b", "c")),
        call(1, 1, "c", **use("b", "a")),
        call(1, 2, "b", **use("a", "missing")),
        call(1, 3, "a"),
        call(1, 4, "e", **use("f")),
        call(1, 5, "f", **use("e")),
        call(1, 6, "g", **use("f")),
        call(1, 7, "self", **use("self")),
        call(2, 0, "b", **use("a")),  # another conversation's "a" is not meant
    ]
    levels = {key: row.level for key, row in linked(spark, rows).items()}
    assert levels == {(1, "a"): 0, (1, "b"): 1, (1, "c"): 2, (1, "d"): 3, (1, "e"): None, (1, "f"): None, (1, "g"): None, (1, "self"): None, (2, "b"): 0}


def test_empty_table(spark):
    assert linked(spark, []) == {}


def test_ids_may_hold_any_character(spark):
    first, second = 'say "a\\b"', "tab\t{}é"
    rows = [call(1, 0, "last", query={"result_of": second}), call(1, 1, second, query={"result_of": first}), call(1, 2, first, query="{\"result_of\":\"last\"}")]
    found = linked(spark, rows)
    assert {key[1]: row.level for key, row in found.items()} == {first: 0, second: 1, "last": 2}
    assert all(row.errors == [] for row in found.values())


def test_very_long_calls_and_results_are_kept(spark):
    text = "x" * (21 << 20)
    found = linked(spark, [call(1, 0, "x", query=text), result(1, 1, "x", text)])[1, "x"]
    assert found.status == "linked" and found.errors == []
    assert json.loads(found.json) == {"arguments": {"query": text}, "id": "x", "name": "search", "result": text}
