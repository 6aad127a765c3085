"""Format chat logs with tool use as canonical JSON, using only built-in functions.

A log has one row per message, with ``conv_id``, ``turn``, ``role`` and ``text``. A message with the role ``tool_call``
also has a ``call_id``, a ``tool`` name and optionally ``depends_on``, the ids of calls whose results it uses; its
text holds the arguments as JSON. A ``tool_result`` has the ``call_id`` of the corresponding call. These three columns
are optional for logs without tool use.

Canonical JSON has no whitespace, and the keys of every object, including the arguments, are sorted.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import left_join_results
from tillhouse.llm.json_values import (
    Schema,
    non_null_array,
    parse_json,
    find_schema_violations,
)
from tillhouse.llm.tool_calls import CALL, link_calls
from tillhouse.operators.ranking import with_running_total
from tillhouse.sources.scratch import materialize

TOOL_COLUMNS = {"call_id": "string", "tool": "string", "depends_on": "array<string>"}


def format_conversations(
    chat_log: DataFrame, tool_schemas: Mapping[str, Schema], part_bytes: int = 1 << 20
) -> DataFrame:
    """Build one JSON ``record`` per ``conv_id`` and ``part``, with ``n_messages`` and sorted, distinct ``problems``.

    The record contains the conversation id, the part number and the messages from ``format_messages``. Conversations
    are split into a new part after every ``part_bytes`` to limit row size. Nothing is truncated.
    """
    grouped = format_messages(chat_log, tool_schemas, part_bytes).groupBy(
        "conv_id", "part"
    )
    messages_json = F.array_join(
        F.sort_array(F.collect_list(F.struct("position", "message")))["message"], ","
    )
    conv_id_json = F.coalesce(
        F.to_json(F.col("conv_id").cast("variant")), F.lit("null")
    )
    record = F.format_string(
        '{"conv_id":%s,"messages":[%s],"part":%d}', conv_id_json, messages_json, "part"
    )
    return grouped.agg(
        F.count("*").alias("n_messages"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("problems")))).alias(
            "problems"
        ),
        record.alias("record"),
    )


def format_messages(
    chat_log: DataFrame, tool_schemas: Mapping[str, Schema], part_bytes: int = 1 << 20
) -> DataFrame:
    """Return each message's ``conv_id``, ``part``, zero-based ``position``, ``problems`` and JSON ``message``.

    Messages are ordered by turn, except that a call follows its dependencies and a result follows its call.
    ``tool_schemas`` maps each tool to the JSON Schema for its arguments. A message has the fields ``arguments``,
    ``call_id``, ``content``, ``depends_on``, ``role`` and ``tool``; null fields are omitted.

    Invalid messages are never dropped. Arguments that are not valid JSON are kept as ``content``. In a dependency
    cycle, one call precedes its dependency and is flagged. Duplicate rows are removed. Ties within a turn are broken
    by call id and then by hash, and null turns sort last. Rows with a null ``conv_id`` form one conversation.
    Other columns are ignored.
    """
    tool_cols = {
        name: F.col(name) if name in chat_log.columns else F.lit(None)
        for name in TOOL_COLUMNS
    }
    typed_tool_cols = [
        tool_cols[name].cast(data_type).alias(name)
        for name, data_type in TOOL_COLUMNS.items()
    ]
    messages = chat_log.select("conv_id", "turn", "role", "text", *typed_tool_cols)
    content_cols = [F.col(name) for name in ("role", "text", "tool", "depends_on")]
    digest = F.xxhash64(*content_cols, *map(F.isnull, content_cols)).alias("digest")
    messages = messages.withColumn(
        "logged",
        F.struct(
            "conv_id", F.isnull("turn").alias("is_last"), "turn", "call_id", digest
        ),
    )

    # Ordering and call links are computed without the text, which is shuffled only once and never by conversation.
    texts = messages.select("logged", "role", "text", "depends_on").dropDuplicates(
        ["logged"]
    )
    with_positions = texts.join(_assign_positions(messages, part_bytes), "logged")
    is_call = F.col("role") == CALL
    arguments = F.col("arguments")
    parsed = with_positions.withColumn(
        "arguments", F.when(is_call, parse_json(F.col("text")))
    )
    message = F.struct(
        arguments,
        F.col("logged.call_id"),
        F.when(arguments.isNull(), F.col("text")).alias("content"),
        F.sort_array(F.array_distinct(F.array_compact("depends_on"))).alias(
            "depends_on"
        ),
        "role",
        "tool",
    )
    problems = F.concat(
        "problems",
        F.when(is_call, _validate_arguments(arguments, tool_schemas)).otherwise(
            non_null_array()
        ),
    )
    return parsed.select(
        "conv_id",
        "part",
        "position",
        problems.alias("problems"),
        F.to_json(message).alias("message"),
    )


def _assign_positions(messages: DataFrame, part_bytes: int) -> DataFrame:
    """Return the conversation id, part, position, tool and call-linking problems for each message key (``logged``)."""
    call_key = F.when(F.col("call_id").isNotNull(), F.struct("conv_id", "call_id"))
    # Add a fixed overhead, since even a message without text takes up space in a record.
    size_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 32
    metadata = messages.select(
        "logged",
        "role",
        "tool",
        "depends_on",
        call_key.alias("call"),
        size_bytes.alias("size"),
    )
    linked = materialize(link_calls(materialize(metadata.distinct())))
    numbered = with_running_total(
        linked.withColumn("conv_id", F.col("logged.conv_id")),
        ["conv_id", "order"],
        "size",
    )
    numbered = materialize(
        numbered.withColumn("offset", F.col("running_total") - F.col("size")).drop(
            "order"
        )
    )

    conv_starts = numbered.groupBy("conv_id").agg(
        F.min("place").alias("first_place"), F.min("offset").alias("first_offset")
    )
    return left_join_results(numbered, conv_starts, conv_id=F.col("conv_id")).select(
        "logged",
        "conv_id",
        F.floor((F.col("offset") - F.col("first_offset")) / part_bytes).alias("part"),
        (F.col("place") - F.col("first_place")).alias("position"),
        "tool",
        "problems",
    )


def _validate_arguments(
    arguments: Column, tool_schemas: Mapping[str, Schema]
) -> Column:
    schema_errors = (
        F.when(F.col("tool") == name, find_schema_violations(arguments, schema))
        for name, schema in tool_schemas.items()
    )
    parse_errors = non_null_array(F.when(arguments.isNull(), "arguments are not JSON"))
    return F.concat(
        parse_errors, F.coalesce(*schema_errors, non_null_array(F.lit("unknown tool")))
    )
