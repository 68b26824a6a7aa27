"""Tool calls in chat records: linked to their results, ordered, checked and serialised.

A tool call is a message of role ``tool_call`` whose text is JSON with ``id``,
``name`` and ``arguments``; a result is a message of role ``tool`` whose text is
JSON with ``id`` and ``content``. An argument ``"$<id>"`` takes the result of the call
with that id, which makes the calls of a conversation a directed graph; text that
begins with ``$`` but names no call is ordinary text.

Ids may come again: logs often number calls anew in each turn. Results and references
therefore go to the latest call with their id so far. All of them are sorted by
conversation, id and turn into ranges of rows, and each range takes the last call of the
ranges before it from a small summary, so one conversation or one id may hold most of
the table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.llm.common import number_rows
from airledger.session import stage

#: How Spark names the type of a JSON value, by JSON-schema type.
TYPES = {
    "string": "^STRING$",
    "integer": r"^(BIGINT|DECIMAL\(\d+,0\))$",
    "number": "^(BIGINT|DECIMAL.*|DOUBLE)$",
    "boolean": "^BOOLEAN$",
    "object": "^OBJECT",
    "array": "^ARRAY",
}


#: Kinds of events on an id, in their order within a turn.
REFERENCE, CALL, RESULT = 0, 1, 2
PLACE = ("conv_id", "id")


def _targets(events: DataFrame) -> DataFrame:
    """Results and references with their ``target``: the latest call with their id up to
    their turn or, if there is none, the first one after."""
    ranged = stage(events.repartitionByRange(*PLACE, "turn", "kind", "call").withColumn("_range", F.spark_partition_id()), "events")
    call = F.when(F.col("kind") == CALL, F.struct("turn", "call"))
    within = Window.partitionBy(*PLACE, "_range").orderBy("turn", "kind", "call").rowsBetween(Window.unboundedPreceding, 0)
    ranges = ranged.groupBy(*PLACE, "_range").agg(F.max(call).alias("last"), F.min(call).alias("first"))
    whole = Window.partitionBy(*PLACE)
    before = ranges.select(
        *PLACE, "_range",
        F.max("last").over(whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
        F.min("first").over(whole).alias("first"),
    )
    placed = ranged.withColumn("latest", F.max(call).over(within)).where(F.col("kind") != CALL).join(before, [*PLACE, "_range"])
    return stage(placed.withColumn("target", F.coalesce("latest", "earlier", "first")["call"]).drop("latest", "earlier", "first", "_range"), "targets")


def _depths(needs: DataFrame) -> DataFrame:
    """``(call, depth)`` of the calls that need others: the length of the longest chain
    each one waits for.

    Each round drops the needs that are settled, and with its last one a call settles.
    Calls in a circle, or behind one, never settle and are left out.
    """
    waiting, rounds = stage(needs.distinct(), "needs"), []
    size = waiting.count()
    while size:
        blocked = waiting.select(F.col("call").alias("needed")).distinct()
        left = stage(waiting.join(blocked, "needed", "left_semi").select("call", "needed"), "needs")
        rounds.append(waiting.select("call").distinct().join(left, "call", "left_anti").withColumn("depth", F.lit(len(rounds) + 1)))
        before, size, waiting = size, left.count(), left
        if size == before:
            break
    return reduce(DataFrame.union, rounds) if rounds else needs.select("call", F.lit(0).alias("depth"))


def _lookup(entries: dict, kind: str) -> Column:
    """A map of a few constants."""
    if not entries:
        return F.lit(None).cast(f"map<string, {kind}>")
    return F.create_map(*[F.lit(part).cast(t) for key, value in entries.items() for part, t in ((key, "string"), (value, kind))])


def link_tool_calls(messages: DataFrame, tools: dict[str, dict]) -> DataFrame:
    """One row per tool call, in the order in which the calls can run.

    ``messages`` has ``conv_id, turn, role, text``; ``tools`` maps a tool's name to
    its JSON schema (``properties`` with ``type``, ``required``). Returns
    ``conv_id, call_id, turn, name, depth, position, errors, record``:

    * ``depth``: length of the chain of calls it waits for; null in a circle;
    * ``position``: gapless from 0 in the conversation, by depth, turn and id;
      calls in a circle come last;
    * ``errors``: what is wrong, sorted; empty if nothing is;
    * ``record``: canonical JSON, keys sorted and no blanks, with the result linked.

    Calls with the same id and text are one call that was sent again, in its first
    turn; calls that share an id only are calls of their own. Of several results for
    a call the first counts. Calls that are not JSON objects or lack an id cannot be
    linked: each is returned by itself with the error ``malformed``, its text as a
    JSON string in ``record``. Null texts are malformed. Messages whose ``conv_id`` is
    null form one conversation. Other columns and roles are ignored; without calls the
    result is empty.
    """
    # In a struct, which is never null itself, a null conv_id equals another one in joins.
    parsed = messages.where("role in ('tool_call', 'tool')").select(
        F.struct("conv_id").alias("conv_id"), "turn", "role", "text", F.try_parse_json(F.col("text")).alias("body")
    )
    parsed = parsed.withColumn("call_id", F.try_variant_get("body", "$.id", "string"))
    sent = parsed.where("role = 'tool_call'")
    calls = sent.where("call_id is not null").groupBy("conv_id", "call_id", "text").agg(F.min("turn").alias("turn"))
    calls = stage(calls.withColumn("call", F.monotonically_increasing_id()), "calls")
    body = F.try_parse_json(F.col("text"))
    named = calls.withColumns(
        {"name": F.try_variant_get(body, "$.name", "string"), "arguments": F.try_variant_get(body, "$.arguments", "variant")}
    )
    arguments = messages.sparkSession.sql(
        "select conv_id, turn, call, name, a.key, schema_of_variant(a.value) as type, try_variant_get(a.value, '$', 'string') as value "
        "from {named}, lateral variant_explode(arguments) a",
        named=named,
    )
    may_refer = F.coalesce((F.col("type") == "STRING") & F.col("value").startswith("$"), F.lit(False))

    nothing = {c: F.lit(None).cast("string") for c in ("text", "name", "key")}
    events = (
        calls.select("conv_id", F.col("call_id").alias("id"), "turn", F.lit(CALL).alias("kind"), "call").withColumns(nothing)
        .unionByName(parsed.where("role = 'tool' and call_id is not null").select(
            "conv_id", F.col("call_id").alias("id"), "turn", F.lit(RESULT).alias("kind"), F.lit(None).cast("long").alias("call"), "text"
        ), allowMissingColumns=True)
        .unionByName(arguments.where(may_refer).select(
            "conv_id", F.expr("substring(value, 2)").alias("id"), "turn", F.lit(REFERENCE).alias("kind"), "call", "name", "key"
        ), allowMissingColumns=True)
    )
    linked = _targets(events)
    references, results = linked.where(F.col("kind") == REFERENCE), linked.where((F.col("kind") == RESULT) & F.col("target").isNotNull())
    depths = _depths(references.where("target is not null").select("call", F.col("target").alias("needed")))

    # What is known of each call comes together in one grouping.
    of_call = arguments.where(~may_refer).select("call", "key", _argument_error(tools, F.col("type")).alias("error"))
    as_text = F.when(F.col("target").isNull(), F.lit("STRING"))  # a reference fits any type
    of_reference = references.select("call", "key", _argument_error(tools, as_text).alias("error"), F.col("target").isNotNull().alias("waits"))
    facts = of_call.unionByName(of_reference, allowMissingColumns=True).unionByName(
        results.select(F.col("target").alias("call"), F.struct("turn", "text").alias("result")), allowMissingColumns=True
    ).unionByName(depths, allowMissingColumns=True)
    known = facts.groupBy("call").agg(
        F.collect_set("key").alias("keys"), F.collect_set("error").alias("wrong"), F.min("result").alias("result"),
        F.max("depth").alias("settled"), F.max("waits").alias("waits"),
    )
    checked = named.join(known, "call", "left")

    none = F.array().cast("array<string>")
    required = F.try_element_at(_lookup({tool: schema.get("required", []) for tool, schema in tools.items()}, "array<string>"), F.col("name"))
    missing = F.transform(F.array_except(required, F.coalesce("keys", none)), lambda key: F.concat(F.lit("missing argument "), key))
    depth = F.when(F.col("waits"), F.col("settled")).otherwise(F.lit(0))
    errors = F.array_sort(
        F.concat(
            F.when(required.isNull(), F.array(F.lit("unknown tool"))).otherwise(F.concat(F.coalesce("wrong", none), missing)),
            F.when(F.col("result").isNull(), F.array(F.lit("no result"))).otherwise(none),
            F.when(depth.isNull(), F.array(F.lit("waits for itself"))).otherwise(none),
        )
    )
    record = F.to_json(
        F.struct(
            "arguments", F.col("call_id").alias("id"), "name",
            F.try_variant_get(F.try_parse_json(F.col("result.text")), "$.content", "variant").alias("result"),
        ),
        {"ignoreNullFields": "false"},
    )
    good = checked.select("conv_id", "call_id", "turn", "name", depth.alias("depth"), errors.alias("errors"), record.alias("record"))
    malformed = sent.where("call_id is null").select(
        "conv_id", "call_id", "turn", F.lit(None).cast("string").alias("name"), F.lit(None).cast("int").alias("depth"),
        F.array(F.lit("malformed")).alias("errors"), F.to_json(F.to_variant_object(F.array("text"))).alias("record"),
    )
    order = [F.col("depth").asc_nulls_last(), "turn", "call_id", "record"]
    rows = good.union(malformed).withColumn("conv_id", F.col("conv_id.conv_id"))
    return number_rows(rows, "conv_id", order, "position").select(
        "conv_id", "call_id", "turn", "name", "depth", "position", "errors", "record"
    )


def _argument_error(tools: dict[str, dict], kind: Column) -> Column:
    """What is wrong with the argument ``key`` of the tool ``name``, whose value is of this
    type; a null type fits any. Null if nothing is wrong."""
    patterns = {f"{tool} {key}": TYPES.get(rule.get("type", ""), "") for tool, schema in tools.items() for key, rule in schema.get("properties", {}).items()}
    pattern = F.try_element_at(_lookup(patterns, "string"), F.concat_ws(" ", "name", "key"))
    return F.when(pattern.isNull(), F.concat(F.lit("unknown argument "), "key")).when(
        ~F.rlike(kind, pattern), F.concat(F.lit("wrong type "), "key")
    )
