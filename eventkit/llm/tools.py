"""Tool calls of conversations, linked with their results and put in order.

A call is a message of the role ``call`` whose text is a JSON object with ``id``,
``name`` and ``arguments``; a result is one of the role ``result`` with ``id`` and
``content``. An argument of the form ``{"result_of": "<id>"}`` stands for the result
of an earlier call.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventkit.session import checkpoint_dir

# In canonical JSON; inside a string, the quotes would have backslashes before them.
_REFERENCE = r'\{"result_of":("[^"\\]*+(?:\\.[^"\\]*+)*+")\}'


def _parsed(text: Column | str) -> Column:
    """The JSON value; null if the text isn't JSON or names a key twice. Strings may be
    longer than the 20 million characters that Spark's JSON functions accept by default."""
    return F.from_json(text, "variant", {"maxStringLen": str((1 << 31) - 1)})


def argument_errors(name: Column, arguments: Column, schemas: Mapping[str, Mapping[str, str]]) -> Column:
    """What is wrong with a call, as an array of short texts, in order; empty if the
    arguments fit. ``schemas`` gives each tool's arguments and their types, as
    ``typeof`` names them (``string``, ``bigint``, ``double``, ``boolean``), followed
    by ``?`` if they may be left out. References to results fit every type."""
    found = F.array(F.lit("unknown tool"))
    for tool, expected in schemas.items():
        checks = []
        for argument, kind in sorted(expected.items()):
            value = F.try_variant_get(arguments, f"$['{argument}']", "variant")
            actual = F.schema_of_variant(value)
            fits = (F.lower(actual) == kind.rstrip("?")) | F.to_json(value).rlike(f"^{_REFERENCE}$")
            missing = F.lit(None) if kind.endswith("?") else F.lit(f"{argument} is missing")
            checks.append(F.when(value.isNull(), missing).when(~fits, F.lit(f"{argument} is not {kind.rstrip('?')}")))
        names = F.json_object_keys(F.to_json(arguments))
        extra = F.transform(F.array_sort(F.array_except(names, F.array(*map(F.lit, sorted(expected))))), lambda k: F.concat(k, F.lit(" is not expected")))
        shape = F.when(names.isNull(), F.array(F.lit("arguments are not an object"))).otherwise(F.concat(F.array_compact(F.array(*checks)), extra))
        found = F.when(name == tool, shape).otherwise(found)
    return found


def _ordered(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``level``: 0 for calls that wait for no other, else
    one more than the highest level among those they wait for. Calls that wait for
    each other, or for such calls, are left out.

    One round settles one level, however many calls it has."""
    waits = calls.select("conv_id", "call_id", F.explode("uses").alias("used"))
    # References to calls that aren't there can't be waited for.
    known = calls.select("conv_id", F.col("call_id").alias("used"))
    waits = waits.join(known, ["conv_id", "used"], "left_semi").distinct().checkpoint()
    settled = calls.select("conv_id", "call_id").join(waits, ["conv_id", "call_id"], "left_anti").checkpoint()
    levels, level = settled.withColumn("level", F.lit(0)), 0
    while not waits.isEmpty():
        level += 1
        left = waits.join(settled.withColumnRenamed("call_id", "used"), ["conv_id", "used"], "left_anti").checkpoint()
        settled = waits.select("conv_id", "call_id").distinct().join(left, ["conv_id", "call_id"], "left_anti").checkpoint()
        if settled.isEmpty():
            break
        levels, waits = levels.union(settled.withColumn("level", F.lit(level))), left
    return levels


def link_tool_calls(messages: DataFrame, schemas: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """One row for each call and each result without a call in ``messages``
    (``conv_id``, ``turn``, ``role``, ``text``):

    - ``conv_id``, ``call_id``, ``call_turn``, ``result_turn``
    - ``level``: calls in the order of (level, call_turn) never come before a call
      whose result they use; null for calls that wait for each other
    - ``status``: ``linked``, ``unanswered`` or ``orphan`` (a result without a call)
    - ``errors``: what in the arguments doesn't fit the tool's schema
    - ``json``: the call with its result, as canonical JSON

    Of calls that share an id in a conversation, the first counts, and so with
    results. Messages of other roles, those with a null in a column, and texts that
    aren't JSON with an id are passed over.
    """
    checkpoint_dir(messages.sparkSession)
    parsed = messages.where("role in ('call', 'result') and conv_id is not null and turn is not null").select(
        "conv_id", "turn", "role", _parsed("text").alias("_body")
    )
    kept = parsed.select("conv_id", "turn", "role", F.try_variant_get("_body", "$.id", "string").alias("call_id"), F.to_json("_body").alias("body")).where("call_id is not null")
    first = kept.groupBy("conv_id", "call_id", "role").agg(F.min(F.struct("turn", "body")).alias("_m")).select("conv_id", "call_id", "role", "_m.*").checkpoint()
    body = _parsed("body")
    arguments = F.try_variant_get(body, "$.arguments", "variant")
    calls = first.where("role = 'call'").select(
        "conv_id",
        "call_id",
        F.col("turn").alias("call_turn"),
        F.try_variant_get(body, "$.name", "string").alias("name"),
        F.to_json(arguments).alias("arguments"),
        F.transform(
            F.regexp_extract_all(F.coalesce(F.to_json(arguments), F.lit("")), F.lit(_REFERENCE), 1), lambda found: F.try_variant_get(_parsed(found), "$", "string")
        ).alias("uses"),
    )
    results = first.where("role = 'result'").select(
        "conv_id", "call_id", F.col("turn").alias("result_turn"), F.to_json(F.try_variant_get(body, "$.content", "variant")).alias("content")
    )
    linked = calls.join(_ordered(calls), ["conv_id", "call_id"], "left").join(results, ["conv_id", "call_id"], "full")
    called, answered = F.col("call_turn").isNotNull(), F.col("result_turn").isNotNull()
    values = [("arguments", _parsed("arguments")), ("id", F.col("call_id")), ("name", F.col("name")), ("result", _parsed("content"))]
    return linked.select(
        "conv_id",
        "call_id",
        "call_turn",
        "result_turn",
        "level",
        F.when(called & answered, "linked").when(called, "unanswered").otherwise("orphan").alias("status"),
        F.when(called, argument_errors(F.col("name"), _parsed("arguments"), schemas)).alias("errors"),
        F.to_json(F.struct(*[value.alias(key) for key, value in values])).alias("json"),
    )
