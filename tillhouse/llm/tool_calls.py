"""Linking tool calls with their results and ordering them by their dependencies, in built-in functions only.

Everything here works on an outline of the messages, without their texts. Its columns are ``logged`` (a struct that
identifies a message and sorts in the order of the log), ``role``, ``size``, ``tool``, ``depends_on`` and ``call`` (a
struct of the conversation and the call id; null without an id).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.json_values import non_null_array
from tillhouse.operators.frames import stack
from tillhouse.operators.joins import skew_join
from tillhouse.sources.scratch import materialize, materialize_measured

CALL, RESULT = "tool_call", "tool_result"


def link_calls(outline: DataFrame) -> DataFrame:
    """For each message: ``logged``, ``size``, ``tool`` (a result has its call's), ``problems`` and its ``order``.

    A call comes after those it depends on, and moves no further down the log than that takes. Its result follows it
    directly. Of several calls or results with one id the first counts; the others stay where they were logged.
    """
    role, logged = F.col("role"), F.col("logged")
    identified = outline.filter(F.col("call").isNotNull())
    first_call = F.min_by(
        F.struct(
            logged.alias("called"), F.col("tool").alias("called_tool"), "depends_on"
        ),
        logged,
    )
    calls = (
        identified.filter(role == CALL)
        .groupBy("call")
        .agg(first_call.alias("first"))
        .select("call", "first.*")
    )
    answers = (
        identified.filter(role == RESULT)
        .groupBy("call")
        .agg(F.min(logged).alias("answered"))
    )
    links = skew_join(
        _order_by_dependencies(materialize(calls)),
        answers.hint("shuffle_hash"),
        ["call"],
    )

    is_tool_message = F.coalesce(role.isin(CALL, RESULT), F.lit(False))
    linked = skew_join(
        outline.filter(is_tool_message), links.hint("shuffle_hash"), ["call"]
    )
    messages = linked.unionByName(
        outline.filter(~is_tool_message), allowMissingColumns=True
    )

    has_call = F.col("called").isNotNull()
    is_call = logged == F.col("called")
    is_answer = has_call & (logged == F.col("answered"))
    problems = non_null_array(
        F.when((role == CALL) & ~has_call, "call without id"),
        F.when((role == CALL) & ~is_call, "repeated call id"),
        F.when(is_call & F.col("answered").isNull(), "call without result"),
        F.when(is_call & F.col("needs_unknown"), "unknown dependency"),
        F.when(is_call & F.col("closes_cycle"), "circular dependency"),
        F.when((role == RESULT) & ~has_call, "result without call"),
        F.when((role == RESULT) & has_call & ~is_answer, "repeated result"),
    )
    with_call = _make_sort_key(F.col("place"), F.col("called"), role == RESULT)
    order = F.when(is_call | is_answer, with_call).otherwise(
        _make_sort_key(_original_position("logged"), logged)
    )
    tool = F.when(role == CALL, F.col("tool")).otherwise(F.col("called_tool"))
    return messages.select(
        logged,
        "size",
        tool.alias("tool"),
        problems.alias("problems"),
        order.alias("order"),
    )


def _order_by_dependencies(calls: DataFrame) -> DataFrame:
    """Give each call a ``place`` after those of its dependencies, and say which dependencies cannot be met.

    A place is a message of the log and a number of steps behind it. Calls in one place keep the order of the log.
    """
    listed_needs = calls.select(
        "called",
        F.explode(F.array_distinct(F.array_compact("depends_on"))).alias("call_id"),
    )
    wanted = listed_needs.select(
        "called", F.struct("called.conv_id", "call_id").alias("call")
    )
    needs = materialize(
        skew_join(
            wanted, calls.select("call", F.col("called").alias("needed")), ["call"]
        ).drop("call")
    )
    moved = materialize(_reposition_calls(needs))

    is_known = F.col("needed").isNotNull()
    needed_order = _make_sort_key(
        F.coalesce("needed_place", _original_position("needed")), F.col("needed")
    )
    unmet = (
        skew_join(needs, moved.toDF("needed", "needed_place"), ["needed"])
        .groupBy("called")
        .agg(
            F.bool_or(~is_known).alias("needs_unknown"),
            F.max(F.when(is_known, needed_order)).alias("last_needed"),
        )
    )
    placed = skew_join(skew_join(calls, moved, ["called"]), unmet, ["called"])
    place = F.coalesce("place", _original_position("called"))
    closes_cycle = (
        F.col("last_needed") >= _make_sort_key(place, F.col("called"))
    ).alias("closes_cycle")
    return placed.select(
        "call",
        "called",
        "called_tool",
        place.alias("place"),
        "needs_unknown",
        closes_cycle,
    )


def _reposition_calls(needs: DataFrame) -> DataFrame:
    """From pairs of a ``called`` and a ``needed`` message, the new ``place`` of each call that has to move.

    Each call takes its latest dependency as its leader, and whole chains of leaders are put in order at once. That may
    leave another dependency the latest, so the conversations in which a call is still too early choose again. This is
    policy iteration: each pass moves calls for good or breaks a cycle, and a plain chain of any length needs one.
    """
    called, needed = F.col("called"), F.col("needed")
    needs = needs.filter(called != needed).withColumns(
        {
            "conversation": F.struct("called.conv_id"),
            "place": _original_position("called"),
            "needed_place": _original_position("needed"),
            "leads": F.lit(False),
        }
    )
    is_too_early = _make_sort_key(F.col("place"), called) < _make_sort_key(
        F.col("needed_place"), needed
    )
    settled = []
    while True:
        disordered = needs.filter(is_too_early).select("conversation").distinct()
        unsettled, count = materialize_measured(disordered, F.count("*"))
        if not count:
            return (
                stack([*settled, needs])
                .filter("place.steps > 0")
                .select("called", "place")
                .distinct()
            )
        settled.append(skew_join(needs, unsettled, ["conversation"], "left_anti"))
        needs = skew_join(needs, unsettled, ["conversation"], "left_semi")

        # Of dependencies in one place, the present leader wins, or else the one that has been pushed furthest.
        rivals = needs.groupBy("called", "needed_place", "leads").agg(
            F.min("needed").alias("needed")
        )
        latest = F.max_by("needed", F.struct("needed_place", "leads"))
        places = _resolve_dependency_chains(
            rivals.groupBy("called").agg(latest.alias("leader"))
        )
        needs = skew_join(
            needs.drop("place", "needed_place"), places, ["called"], "inner"
        )
        needs = skew_join(
            needs, places.drop("leader").toDF("needed", "needed_place"), ["needed"]
        ).withColumns(
            {
                "needed_place": F.coalesce(
                    "needed_place", _original_position("needed")
                ),
                "leads": needed == F.col("leader"),
            }
        )
        # A call cannot follow one that it has pushed itself. Giving up that need is what breaks a cycle.
        needs = materialize(
            needs.drop("leader").filter(F.col("needed_place.after") != called)
        )


def _resolve_dependency_chains(leaders: DataFrame) -> DataFrame:
    """Add each call's ``place``: the last logged call on its chain of leaders, and how many links lie between them.

    Every step looks twice as far up the chain, so a chain of a million calls takes twenty. Once a step moves no call,
    no later one would, even where the chain runs in a circle.
    """
    nearest = F.greatest(
        _original_position("called"), _make_position(F.col("leader"), F.lit(1))
    )
    chains = materialize(
        leaders.withColumns({"place": nearest, "reached": F.col("leader")})
    )
    distance = 1
    while True:
        onward = chains.select("called", "place", "reached").toDF(
            "reached", "onward_place", "onward"
        )
        is_pushed = F.col("onward_place.after") > F.col("place.after")
        behind = _make_position(
            F.col("onward_place.after"), F.col("onward_place.steps") + distance
        )
        doubled = skew_join(chains, onward, ["reached"]).select(
            *leaders.columns,
            F.when(is_pushed, behind).otherwise(F.col("place")).alias("place"),
            F.coalesce("onward", "reached").alias("reached"),
            is_pushed.alias("is_pushed"),
        )
        chains, count = materialize_measured(doubled, F.count_if("is_pushed"))
        if not count:
            return chains.select(*leaders.columns, "place")
        distance *= 2


def _original_position(message: str) -> Column:
    return _make_position(F.col(message), F.lit(0))


def _make_position(after: Column, steps: Column) -> Column:
    return F.struct(after.alias("after"), steps.cast("long").alias("steps"))


def _make_sort_key(
    place: Column, logged: Column, is_result: Column | bool = False
) -> Column:
    return F.struct(
        place.alias("place"),
        logged.alias("logged"),
        F.lit(is_result).alias("is_result"),
    )
