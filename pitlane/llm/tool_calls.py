"""Linking tool calls in conversations to their results, as canonical JSON messages.

All steps are DataFrame operations. Keys of JSON objects come out sorted and
without white space, so equal messages are equal strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane.llm.tables import saved

# Spark's names of value types, by the JSON schema type that they satisfy.
JSON_TYPES = {
    "string": "STRING",
    "integer": "BIGINT",
    "number": "(BIGINT|DOUBLE|DECIMAL.*)",
    "boolean": "BOOLEAN",
    "array": "ARRAY.*",
    "object": "OBJECT.*",
}


def plain_numbers(json: Column) -> Column:
    """JSON text with each number written in one way: 1e2, 100.0 and 100 become 100.

    Numbers that a decimal can't hold are written as doubles.
    """
    # Control characters can't occur in JSON, so they can stand for what is escaped.
    marked = F.replace(F.replace(json, F.lit("\\\\"), F.lit("\x01")), F.lit('\\"'), F.lit("\x02"))

    def plain(token: Column) -> Column:
        exact, double = token.try_cast("decimal(38,18)"), token.try_cast("double")
        digits = F.regexp_replace(exact.cast("string"), r"(\.\d*?)0+$", "$1")
        short = F.regexp_replace(digits, r"\.$", "")
        return F.when(double.isNull(), token).when(exact.cast("double") == double, short).otherwise(double.cast("string"))

    def outside(part: Column, i: Column) -> Column:
        """Quotation marks separate the parts, so every second one is a text."""
        numbers = F.regexp_extract_all(part, F.lit(r"[-+0-9][-+.eE0-9]*|[^-+0-9]+"), F.lit(0))
        changed = F.array_join(F.transform(numbers, plain), "")
        return F.when((i % 2 == 1) | ~part.rlike("[0-9][.eE]|-0"), part).otherwise(changed)

    joined = F.array_join(F.transform(F.split(marked, '"', -1), outside), '"')
    return F.replace(F.replace(joined, F.lit("\x02"), F.lit('\\"')), F.lit("\x01"), F.lit("\\\\"))


def values_at(arguments: Column, path: Column) -> Column:
    """The variants at a path like ``filter.tags.[].name``; null for each that is missing in an object there."""

    def inside(values: Column, step: Column) -> Column:
        def below(value: Column) -> Column:
            field = F.element_at(value.try_cast("map<string, variant>"), step)
            items = F.when(step == "[]", value.try_cast("array<variant>")).otherwise(F.array(field))
            return F.when(value.isNotNull(), items)

        return F.flatten(F.array_compact(F.transform(values, below)))

    return F.aggregate(F.split(path, r"\."), F.array(arguments), inside)


def argument_problems(arguments: Column, parameters: Column) -> Column:
    """What is wrong with ``arguments`` (variant), as sorted texts.

    ``parameters`` is an array of (name, type, required, choices); null means that the
    tool isn't known. Names can be paths: ``filter.from`` is a field of the object ``filter``, and
    ``tags.[]`` stands for every item of the list ``tags``. What is required may only be missing along
    with the object that would hold it.
    """
    expected = F.create_map(*(F.lit(x) for pair in JSON_TYPES.items() for x in pair))

    def wrong(p: Column) -> Column:
        values = values_at(arguments, p["name"])
        pattern = F.concat(F.lit("^"), F.element_at(expected, p["type"]), F.lit("$"))
        given = F.array_compact(values)
        fits = F.forall(given, lambda value: F.regexp_like(F.schema_of_variant(value), pattern))
        chosen = F.forall(given, lambda value: F.array_contains(p["choices"], value.try_cast("string")))
        return F.array(
            F.when(p["required"] & F.exists(values, lambda value: value.isNull()), F.concat(F.lit("missing "), p["name"])),
            F.when(~fits, F.concat(F.lit("type of "), p["name"])),
            F.when(fits & ~chosen, F.concat(F.lit("choice of "), p["name"])),
        )

    names = F.transform(parameters, lambda p: F.split_part(p["name"], F.lit("."), F.lit(1)))
    keys = F.map_keys(arguments.try_cast("map<string, variant>"))
    unexpected = F.transform(F.array_except(keys, names), lambda name: F.concat(F.lit("unexpected "), name))
    problems = F.concat(F.array_compact(F.flatten(F.transform(parameters, wrong))), unexpected)
    return F.when(parameters.isNull(), F.array(F.lit("unknown tool"))).otherwise(F.array_sort(problems))


def chain_starts(single: DataFrame) -> DataFrame:
    """(conversation, call, start, distance) for calls with one need each.

    Following the needs from ``call``, ``start`` is the first call that isn't in
    ``single`` (conversation, call, need). Every round doubles the distance
    covered. Calls that lead into a cycle are left out.
    """
    chains = single.select("conversation", "call", F.col("need").alias("start"), F.lit(1).alias("distance"))
    chains = saved(chains, "call-chains")
    before = None
    while True:
        beyond = chains.select(
            "conversation", F.col("call").alias("start"), F.col("start").alias("next"), F.col("distance").alias("more")
        )
        chains = saved(
            chains.select("conversation", "call", "start", "distance")
            .join(beyond, ["conversation", "start"], "left")
            .select(
                "conversation",
                "call",
                F.when(F.col("more").isNull(), F.col("start")).otherwise(F.col("next")).alias("start"),
                (F.col("distance") + F.coalesce("more", F.lit(0))).alias("distance"),
                F.col("more").isNotNull().alias("moved"),
            ),
            "call-chains",
        )
        moved = chains.where("moved").count()
        # Each round some chain ends, unless only cycles are left.
        if moved in (0, before):
            return chains.where("not moved").drop("moved")
        before = moved


def call_steps(calls: DataFrame) -> DataFrame:
    """(conversation, call, step) so that each call comes after all those it needs.

    Calls that need nothing have step 0. Calls in a cycle, and those that need
    one or an unknown call, are left out. Chains of calls with one need each take
    rounds by the logarithm of their length; besides, there are as many rounds as
    calls with several needs follow each other.
    """
    keys = ["conversation", "call"]
    needs = saved(calls.select(*keys, F.explode("needs").alias("need")).distinct(), "call-needs")
    counted = needs.groupBy(*keys).agg(F.count("*").alias("open"), F.min("need").alias("need"))
    chains = chain_starts(counted.where("open = 1"))
    # Calls with several needs wait for the starts of the chains that they need.
    starts = saved(
        needs.join(counted.where("open > 1").select(*keys), keys, "left_semi")
        .join(chains.withColumnRenamed("call", "need"), ["conversation", "need"], "left")
        .groupBy(*keys, F.coalesce("start", "need").alias("need"))
        .agg((F.max(F.coalesce("distance", F.lit(0))) + 1).alias("distance")),
        "call-starts",
    )
    ready = calls.where(F.coalesce(F.size("needs"), F.lit(0)) <= 0)
    ready = saved(ready.select(*keys, F.lit(0).alias("step")), "call-steps")
    placed = ready
    waiting = starts.groupBy(*keys).agg(F.count("*").alias("open"), F.lit(0).alias("step"))
    while not (ready.isEmpty() or waiting.isEmpty()):
        met = (
            starts.join(ready.withColumnRenamed("call", "need"), ["conversation", "need"])
            .groupBy(*keys).agg(F.count("*").alias("met"), F.max(F.col("step") + F.col("distance")).alias("reached"))
        )
        waiting = saved(
            waiting.join(met, keys, "left").select(
                *keys,
                (F.col("open") - F.coalesce("met", F.lit(0))).alias("open"),
                F.greatest("step", "reached").alias("step"),
            ),
            "call-waiting",
        )
        ready = waiting.where("open = 0").select(*keys, "step")
        waiting = waiting.where("open > 0")
        placed = placed.unionByName(ready)
    chained = chains.join(placed.withColumnRenamed("call", "start"), ["conversation", "start"])
    return placed.unionByName(chained.select(*keys, (F.col("step") + F.col("distance")).alias("step")))


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One message for each call, with its result and what is wrong with it.

    ``calls`` has conversation, turn, call, tool, arguments (JSON text) and needs
    (ids of calls whose results it uses); ``results`` has conversation, call and
    content; ``tools`` has tool, name, type, required and perhaps choices (texts), one row per
    parameter; see ``argument_problems``. Arguments that repeat a name are a problem, not a guess.
    Returns (conversation, step, turn, call, problems, message); a conversation
    reads in the order of step, turn and call. ``step`` is null for calls in a
    cycle. Of repeated calls the first by turn and text stays, and of repeated results
    the first by text. Calls without a conversation or id can't be linked and
    are left out, as are results without a call.
    """
    keys = ["conversation", "call"]
    first = calls.where("conversation is not null and call is not null").groupBy(*keys).agg(
        F.min(F.struct("turn", "tool", "arguments", "needs")).alias("said")
    )
    first = saved(first.select(*keys, "said.*"), "tool-calls")
    answers = results.groupBy(*keys).agg(
        F.min("content").alias("content"), F.count("*").alias("answers")
    )
    choices = F.col("choices") if "choices" in tools.columns else F.lit(None).cast("array<string>")
    parameter = F.struct("name", "type", "required", choices.alias("choices"))
    parameters = tools.groupBy("tool").agg(
        F.array_compact(F.collect_list(F.when(F.col("name").isNotNull(), parameter))).alias("parameters")
    )
    linked = (
        first.join(answers.hint("shuffle_hash"), keys, "left")
        .join(parameters, "tool", "left")
        .join(call_steps(first), keys, "left")
        .withColumn("given", F.try_parse_json(plain_numbers(F.col("arguments"))))
    )
    unanswered = F.when(F.col("answers").isNull(), F.array(F.lit("no result"))).otherwise(
        F.array().cast("array<string>")
    )
    cyclic = F.when(F.col("step").isNull(), F.array(F.lit("needs a missing or later call"))).otherwise(
        F.array().cast("array<string>")
    )
    # The variant parser refuses repeated names, this one doesn't.
    loose = F.from_json("arguments", "map<string, string>")
    is_object = F.col("given").try_cast("map<string, variant>").isNotNull()
    unread = F.when(F.col("given").isNull() & (F.size(loose) > 0), "arguments repeat a name").otherwise(
        "arguments aren't a JSON object"
    )
    wrong = F.when(F.col("parameters").isNotNull() & ~is_object, F.array(unread)).otherwise(
        argument_problems(F.col("given"), F.col("parameters"))
    )
    problems = F.concat(wrong, unanswered, cyclic)
    message = F.to_json(F.struct(
        F.col("given").alias("arguments"),
        F.col("call").alias("id"),
        F.col("content").alias("result"),
        "tool",
    ))
    return linked.select(
        "conversation", "step", "turn", "call", problems.alias("problems"), message.alias("message")
    )
