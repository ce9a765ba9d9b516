"""Bring chat records of different layouts into one training format.

Data sets name the same things differently: lists of messages, instructions
with an optional input, prompts with a completion. A record's nested field
paths are its schema's fingerprint; their hash selects a declarative mapping
from that layout to canonical turns of a role and a text. A template then
marks the turns, and a loss mask covers what the assistant says.

Control strings inside texts are escaped by a backslash after their first
character, and backslashes are doubled, so texts can be read back exactly.

All of it is column expressions. Defined results: a null text is empty, as is
a null role. A record that is no JSON or has an unknown layout has null turns
and a null format, and stays in the result. Repeated rows are formatted each;
an empty table gives an empty result. Other columns are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MESSAGES = "array<struct<{role}:string,{text}:string>>"
#: Field paths of each layout, as written by :func:`field_paths`, and its turns
#: in SQL over the parsed record ``v``.
LAYOUTS = {
    "{messages:[{content,role}]}": f"variant_get(v, '$.messages', '{_MESSAGES.format(role='role', text='content')}')",
    "{conversations:[{from,value}]}": f"variant_get(v, '$.conversations', '{_MESSAGES.format(role='from', text='value')}')",
    "{instruction,output}": "array(struct('user', {instruction}), struct('assistant', {output}))",
    "{input,instruction,output}": "array(struct('user', concat({instruction}, '\\n', {input})), struct('assistant', {output}))",
    "{completion,prompt}": "array(struct('user', {prompt}), struct('assistant', {completion}))",
    "{completion,prompt,system}": "array(struct('system', {system}), struct('user', {prompt}), struct('assistant', {completion}))",
}
#: Names that layouts use for the canonical roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant"}

OPEN, CLOSE, END = "<|", "|>", "<|end|>"
#: The first character of every control string, where the rest follows.
_CONTROL = r"<(?=\||/?s>)|\|(?=>)|\[(?=/?INST\])"
_TURNS = "array<struct<role:string,text:string>>"


def field_paths(record: Column) -> Column:
    """Nested field names of a parsed record, without the values' types."""
    names = F.schema_of_variant(record)
    for found, put in (
        (r": (VOID|STRING|BOOLEAN|BIGINT|DOUBLE|FLOAT|DATE|TIMESTAMP|TIMESTAMP_NTZ|BINARY|DECIMAL\(\d+,\d+\))(?=[,>])", ""),
        ("OBJECT<", "{"), ("ARRAY<", "["), (r"(\{[^{}\[\]>]*)>", r"$1}"), (r"\}>", "}]"), (r"\]>", "]}"), (": ", ":"), (", ", ","),
    ):
        names = F.regexp_replace(names, found, put)
    return names


def canonical_turns(records: DataFrame, record: str = "record") -> DataFrame:
    """Add ``fingerprint`` and ``turns``, an array of ``role, text``."""
    df = records.select(F.struct("*").alias("_row"), F.try_parse_json(record).alias("v"))
    df = df.withColumn("fingerprint", F.xxhash64(field_paths(F.col("v"))))
    turns = F.lit(None).cast(_TURNS)
    for paths, sql in LAYOUTS.items():
        for name in paths.strip("{}").split(","):
            sql = sql.replace("{" + name + "}", f"coalesce(variant_get(v, '$.{name}', 'string'), '')")
        turns = F.when(F.col("fingerprint") == F.xxhash64(F.lit(paths)), F.expr(sql).cast(_TURNS)).otherwise(turns)
    known = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))

    def clean(turn: Column) -> Column:
        role = F.coalesce(F.element_at(known, turn["role"]), turn["role"], F.lit(""))
        return F.struct(role.alias("role"), F.coalesce(turn["text"], F.lit("")).alias("text"))

    kept = (F.col("_row")[c].alias(c) for c in records.columns if c not in ("fingerprint", "turns"))
    return df.withColumn("turns", F.transform(turns, clean)).select(*kept, "fingerprint", "turns")


def conversation_records(rows: DataFrame) -> DataFrame:
    """``conv_id, record``: a JSON record for each conversation of a table with
    one row per turn (``conv_id, turn, role, text``).

    Turns are in order, those without a number last, ties by role and text. A
    null role or text is empty. A conversation gets the simplest layout that
    holds its turns; where two do, the parity of its id decides, so that tables
    mix layouts as collected data sets do."""
    empty = F.lit("")
    turn = F.struct(F.col("turn").isNull().alias("last"), "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    talks = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("t"))
    roles = F.array_join(F.transform("t", lambda x: x["role"]), ",")

    def record(**fields: Column) -> Column:
        return F.to_json(F.struct(*(v.alias(k) for k, v in fields.items())))

    def said(i: int) -> Column:
        return F.get("t", F.lit(i))["text"]

    other_names = F.create_map(*map(F.lit, ("user", "human", "assistant", "gpt")))
    messages = F.transform("t", lambda x: F.struct(x["role"].alias("role"), x["text"].alias("content")))
    renamed = F.transform("t", lambda x: F.struct(F.coalesce(F.element_at(other_names, x["role"]), x["role"]).alias("from"), x["text"].alias("value")))
    even = F.col("conv_id") % 2 == 0
    json = (
        F.when((roles == "user,assistant") & even, record(instruction=said(0), output=said(1)))
        .when(roles == "user,assistant", record(prompt=said(0), completion=said(1)))
        .when(roles == "system,user,assistant", record(system=said(0), prompt=said(1), completion=said(2)))
        .when(even, record(messages=messages))
        .otherwise(record(conversations=renamed))
    )
    return talks.select("conv_id", json.alias("record"))


def escape(text: Column) -> Column:
    """Take all control strings out of a text, reversibly."""
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), _CONTROL, r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def format_turns(df: DataFrame) -> DataFrame:
    """Add ``formatted`` and ``loss_mask``: the spans in code points, end
    exclusive, of the assistant's texts in it."""

    def parts(turn: Column) -> Column:
        head = F.concat(F.lit(OPEN), escape(turn["role"]), F.lit(CLOSE))
        return F.struct(head.alias("head"), escape(turn["text"]).alias("body"), (turn["role"] == "assistant").alias("learn"))

    df = df.withColumn("_parts", F.transform("turns", parts))
    sizes = F.transform("_parts", lambda p: F.struct(F.length(p["head"]).alias("head"), F.length(p["body"]).alias("body"), p["learn"].alias("learn")))

    def add(state: Column, size: Column) -> Column:
        start = state["at"] + size["head"]
        span = F.array(F.struct(start.alias("start"), (start + size["body"]).alias("stop")))
        spans = F.when(size["learn"], F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct((start + size["body"] + len(END)).alias("at"), spans.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,stop:int>>)").alias("spans"))
    text = F.array_join(F.transform("_parts", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "")
    return df.withColumns({"formatted": text, "loss_mask": F.aggregate(sizes, start, add, lambda s: s["spans"])}).drop("_parts")


def read_turns(formatted: str) -> Column:
    """The turns of a formatted conversation, as they were."""
    marked = F.filter(F.split(formatted, r"<\|end\|>", -1), lambda x: x != "")

    def turn(x: Column) -> Column:
        role = F.substring_index(F.substring(x, len(OPEN) + 1, F.length(x)), CLOSE, 1)
        body = F.substring(x, F.length(role) + len(OPEN + CLOSE) + 1, F.length(x))
        return F.struct(unescape(role).alias("role"), unescape(body).alias("text"))

    return F.transform(marked, turn)


def learnt_text(formatted: str, loss_mask: str) -> Column:
    """All text under the loss mask, unescaped and joined."""
    return F.array_join(F.transform(loss_mask, lambda s: unescape(F.substring(F.col(formatted), s["start"] + 1, s["stop"] - s["start"]))), "")


def conversation_digests(records: DataFrame) -> DataFrame:
    """Format ``conv_id, record`` rows and describe what can be read back."""
    df = format_turns(canonical_turns(records)).select("conv_id", "formatted", "loss_mask")
    df = df.withColumns({"_turns": read_turns("formatted"), "_learnt": learnt_text("formatted", "loss_mask")})
    said = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return df.select(
        "conv_id",
        F.size("_turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("_learnt").cast("long").alias("loss_chars"),
        F.sha2(F.col("_learnt").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def formatted_conversations(rows: DataFrame) -> DataFrame:
    """Format the conversations of a table with one row per turn."""
    return conversation_digests(conversation_records(rows))
