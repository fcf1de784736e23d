"""Link and validate tool calls in chats, and serialize the chats as canonical JSON. Runs entirely in Spark SQL.

A message is (conv_id, turn, role, text, tool_calls, tool_call_id). It may contain tool calls, each of which may depend
on other calls in the conversation. A message with a tool_call_id is the result of that call, regardless of its turn.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliograph.functions.values import (
    let,
    coalesce_blank,
    coalesce_empty_array,
    with_pushdown_barrier,
)
from foliograph.llm.json_schema import strict_variant, violations
from foliograph.operators.ranking import add_group_row_numbers
from foliograph.operators.unions import union_all
from foliograph.sources.scratch import materialize

TOOL_CALLS_SCHEMA = (
    "array<struct<id:string,name:string,arguments:string,depends_on:array<string>>>"
)

Tools = Mapping[str, Mapping]

_CALL_KEY = ["conv_id", "call_id"]


def with_empty_tool_columns(conversations: DataFrame) -> DataFrame:
    """Convert (conv_id, turn, role, text) rows to the message schema by adding null tool columns."""
    null_columns = {
        "tool_calls": F.lit(None).cast(TOOL_CALLS_SCHEMA),
        "tool_call_id": F.lit(None).cast("string"),
    }
    return conversations.select("conv_id", "turn", "role", "text").withColumns(
        null_columns
    )


def link_tool_calls(messages: DataFrame, tools: Tools) -> DataFrame:
    """Return (conv_id, call_id, turn, name, n_calls, n_results, violations, problems) for each referenced call id.

    `tools` maps each tool name to the JSON Schema of its arguments. turn, name and schema `violations` come from the
    first call with that id. `problems` lists which of these apply: circular_dependency, invalid_arguments,
    malformed_arguments, orphan_result, repeated_call, repeated_result, unanswered_call, unknown_tool, and
    unmet_dependency (a call depends on this id, but it is first called in a later message or never called).
    A null call id defaults to '', and null arguments to '{}'. Messages are handled as in `format_chats`.
    """
    call_summary = _aggregate_tool_calls(_with_message_position(messages), tools)
    return call_summary.select(
        *_CALL_KEY,
        "first.turn",
        "first.name",
        "n_calls",
        "n_results",
        "first.violations",
        "problems",
    )


def format_chats(
    messages: DataFrame, tools: Tools, messages_per_part: int = 1_000
) -> DataFrame:
    """Serialize each conversation to rows of (conv_id, part, n_parts, n_messages, n_calls, valid, problems, json).

    Messages are ordered by turn. A message's calls are sorted topologically, and their results directly follow it in
    call order; an orphan result stays at its own turn. `json` is {"messages":[...]} with sorted keys and no
    whitespace, including within arguments; malformed arguments are kept as a string. A conversation is `valid` if
    `link_tool_calls` reports no problems for it. Long conversations are split into parts to bound the row size.

    Only messages with a null conv_id are dropped, since they belong to no chat. Null turns sort last. Messages with
    the same turn, including duplicates, are all kept, with a content hash as the tiebreaker. A null role or text is
    written as ''. Other columns are ignored, and empty input produces empty output.
    """
    positioned = _with_message_position(messages)
    call_summary = materialize(_aggregate_tool_calls(positioned, tools))
    first_calls = call_summary.filter("n_calls > 0").select(*_CALL_KEY, "first")
    results = positioned.filter(F.col("call_id").isNotNull()).join(
        first_calls.hint("shuffle_hash"), _CALL_KEY, "left"
    )
    events = union_all([results, positioned.filter(F.col("call_id").isNull())]).select(
        "conv_id",
        F.coalesce("first.place", "place").alias("anchor"),
        F.col("first.rank").alias("rank"),
        "place",
        F.size("calls").alias("n_calls"),
        _message_json().alias("json"),
    )
    numbered = add_group_row_numbers(
        events, ["conv_id"], ["anchor", "rank", "place"], superset=messages
    )
    part, last_part = (
        F.floor(pos / messages_per_part)
        for pos in (F.col("position"), F.col("group_size") - 1)
    )
    parts = numbered.groupBy(
        "conv_id", part.alias("part"), (last_part + 1).alias("n_parts")
    ).agg(
        F.count("*").alias("n_messages"),
        F.sum("n_calls").alias("n_calls"),
        F.array_join(
            F.sort_array(F.collect_list(F.struct("position", "json")))["json"], ","
        ).alias("json"),
    )
    problems_by_conv = call_summary.select(
        "conv_id", F.explode("problems").alias("problem")
    ).groupBy("conv_id")
    return parts.join(
        problems_by_conv.agg(F.sort_array(F.collect_set("problem")).alias("problems")),
        "conv_id",
        "left",
    ).select(
        *parts.drop("json").columns,
        F.col("problems").isNull().alias("valid"),
        coalesce_empty_array("problems").alias("problems"),
        F.concat(F.lit('{"messages":['), "json", F.lit("]}")).alias("json"),
    )


def _with_message_position(messages: DataFrame) -> DataFrame:
    """Add each message's sort key within its conversation (`place`) and its `calls` in dependency order."""
    content_cols = ["role", "text", "tool_calls", "tool_call_id"]
    turn = F.col("turn").cast("bigint")
    sort_key = F.struct(
        F.coalesce(turn, F.lit(2**63 - 1)).alias("turn"),
        F.xxhash64(*content_cols).alias("tie"),
    )
    df = messages.filter(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", sort_key.alias("place"), *content_cols
    )
    df = with_pushdown_barrier(
        df,
        "calls",
        _sort_calls_topologically(F.array_compact(coalesce_empty_array("tool_calls"))),
    )
    return df.drop("tool_calls").withColumnRenamed("tool_call_id", "call_id")


def _sort_calls_topologically(calls: Column) -> Column:
    """Sort one message's calls topologically, level by level, preserving input order within each level.

    Calls in or downstream of a cycle are never unblocked. They sort last and are marked `circular`.
    """

    def process_next_level(state: Column, _: Column) -> Column:
        def is_blocked(call: Column) -> Column:
            return F.coalesce(
                F.arrays_overlap(call["depends_on"], state["waiting"]["id"]),
                F.lit(False),
            )

        sorted_calls = F.concat(
            state["done"], F.filter(state["waiting"], lambda call: ~is_blocked(call))
        )
        next_state = _sort_state(
            sorted_calls,
            F.filter(state["waiting"], is_blocked),
            F.size(state["waiting"]),
        )
        return F.when(F.size(state["waiting"]) == state["n_before"], state).otherwise(
            next_state
        )

    def finish(state: Column) -> Column:
        all_calls = F.concat(state["done"], state["waiting"])
        return F.transform(
            all_calls,
            lambda call, i: call.withField("circular", i >= F.size(state["done"])),
        )

    return F.aggregate(
        calls,
        _sort_state(F.slice(calls, 1, 0), calls, F.lit(0)),
        process_next_level,
        finish,
    )


def _sort_state(
    sorted_calls: Column, pending_calls: Column, n_prev_pending: Column
) -> Column:
    return F.struct(
        sorted_calls.alias("done"),
        pending_calls.alias("waiting"),
        n_prev_pending.alias("n_before"),
    )


def _aggregate_tool_calls(messages: DataFrame, tools: Tools) -> DataFrame:
    """Aggregate calls, results and dependencies into one row per (conv_id, call_id)."""
    calls = messages.select(
        "conv_id", "place", "turn", F.posexplode("calls").alias("rank", "call")
    ).select("*", "call.*")
    parsed = with_pushdown_barrier(
        calls, "value", strict_variant(F.coalesce("arguments", F.lit("{}")))
    )
    violations_by_tool = [
        F.when(F.col("name") == name, violations(F.col("value"), schema))
        for name, schema in tools.items()
    ]
    validated = with_pushdown_barrier(
        parsed,
        "violations",
        F.coalesce(*violations_by_tool, F.array().cast("array<string>")),
    )
    call_problems = {
        "circular_dependency": F.col("circular"),
        "invalid_arguments": F.size("violations") > 0,
        "malformed_arguments": F.col("value").isNull(),
        "unknown_tool": ~coalesce_blank("name").isin(list(tools)),
    }
    invocations = validated.select(
        "conv_id",
        coalesce_blank("id").alias("call_id"),
        F.struct("place", "rank", "turn", "name", "violations").alias("made"),
        *[condition.alias(name) for name, condition in call_problems.items()],
    )
    results = messages.filter(F.col("call_id").isNotNull()).select(
        *_CALL_KEY, F.lit(True).alias("answered")
    )
    dependencies = calls.selectExpr(
        "conv_id", "explode(array_compact(depends_on)) AS call_id", "place AS needed"
    )
    references = union_all([invocations, results, dependencies])
    call_summary = references.groupBy(_CALL_KEY).agg(
        F.min("made").alias("first"),
        F.count("made").alias("n_calls"),
        F.count("answered").alias("n_results"),
        F.min("needed").alias("needed"),
        *[F.max(name).alias(name) for name in call_problems],
    )

    n_calls = F.col("n_calls")
    n_results = F.col("n_results")
    problems = {name: F.col(name) for name in call_problems} | {
        "orphan_result": (n_calls == 0) & (n_results > 0),
        "unanswered_call": (n_calls > 0) & (n_results == 0),
        "repeated_call": n_calls > 1,
        "repeated_result": n_results > 1,
        "unmet_dependency": F.col("needed").isNotNull()
        & ((n_calls == 0) | (F.col("first.place") > F.col("needed"))),
    }
    problem_names = F.array_compact(
        F.array([F.when(problems[name], name) for name in sorted(problems)])
    )
    return call_summary.select(
        *_CALL_KEY, "first", "n_calls", "n_results", problem_names.alias("problems")
    )


def _message_json() -> Column:
    """Serialize a message to JSON with keys in alphabetical order, omitting null fields."""

    def build_call_struct(call: Column) -> Column:
        arguments = F.coalesce(call["arguments"], F.lit("{}"))
        return F.struct(
            F.coalesce(strict_variant(arguments), arguments.cast("variant")).alias(
                "arguments"
            ),
            _null_if_empty(
                F.array_sort(F.array_distinct(F.array_compact(call["depends_on"])))
            ).alias("depends_on"),
            coalesce_blank(call["id"]).alias("id"),
            coalesce_blank(call["name"]).alias("name"),
        )

    fields = F.struct(
        coalesce_blank("text").alias("content"),
        F.col("first.name").alias("name"),
        coalesce_blank("role").alias("role"),
        F.col("call_id").alias("tool_call_id"),
        _null_if_empty(F.transform("calls", build_call_struct)).alias("tool_calls"),
    )
    return F.to_json(fields, {"ignoreNullFields": "true"})


def _null_if_empty(values: Column) -> Column:
    return let(values, lambda array: F.when(F.size(array) > 0, array))
