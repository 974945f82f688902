"""Chat formatting: records of many layouts to canonical turns, and turns to one marked-up string."""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

TURNS = "array<struct<role:string,text:string>>"
START, END, NEWLINE = "<|im_start|>", "<|im_end|>", "<|newline|>"


class Layout(NamedTuple):
    """Where one kind of record holds its turns."""

    paths: tuple[str, ...]
    turns: Callable[[Callable[[str], Column]], Column]


def _pairs(*parts: tuple[str, str]) -> Callable[[Callable[[str], Column]], Column]:
    """Turns from (role, field) pairs; a field that is null or empty gives no turn unless it is the last."""

    def turns(field: Callable[[str], Column]) -> Column:
        said = F.array(*(F.struct(F.lit(role).alias("role"), field(path).alias("text")) for role, path in parts))
        return F.filter(said, lambda turn, i: (F.length(turn["text"]) > 0) | (i == len(parts) - 1))

    return turns


def _list(name: str, role: str, text: str) -> Callable[[Callable[[str], Column]], Column]:
    schema = f"array<struct<`{role}`:string,`{text}`:string>>"
    return lambda field: F.transform(F.from_json(field(name), schema), lambda m: F.struct(m[role].alias("role"), m[text].alias("text")))


#: A layout is chosen by its nested field paths; fields not named in any layout don't count.
LAYOUTS = (
    Layout(("messages[].content", "messages[].role"), _list("messages", "role", "content")),
    Layout(("conversations[].from", "conversations[].value"), _list("conversations", "from", "value")),
    Layout(("input", "instruction", "output"), _pairs(("user", "instruction"), ("user", "input"), ("assistant", "output"))),
    Layout(("instruction", "output"), _pairs(("user", "instruction"), ("assistant", "output"))),
    Layout(("completion", "prompt"), _pairs(("user", "prompt"), ("assistant", "completion"))),
    Layout(("prompt", "response"), _pairs(("user", "prompt"), ("assistant", "response"))),
)
KNOWN = sorted({path for layout in LAYOUTS for path in layout.paths})
#: The columns of a table that holds one turn per row.
TURN_ROWS = ("role", "text", "turn")
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def canonical(turns: Column) -> Column:
    """Turns with ``user`` and ``assistant`` for the role names of other conventions; other roles stay as they are."""
    names = F.create_map(*(F.lit(x) for pair in ROLE_NAMES.items() for x in pair))
    return F.transform(turns, lambda t: F.struct(F.coalesce(names[t["role"]], t["role"]).alias("role"), t["text"].alias("text")))


def paths_digest(paths: tuple[str, ...] | list[str]) -> str:
    """The fingerprint of a set of nested field paths."""
    return sha256("\n".join(sorted(paths)).encode()).hexdigest()


def record_turns(records: DataFrame, record: str = "record") -> DataFrame:
    """Add ``fingerprint`` and ``turns`` to JSON records of mixed layouts.

    The fingerprint hashes the record's known nested field paths in sorted
    order and selects the layout that maps it.  Null or broken JSON and
    unknown layouts have null ``turns``.  Roles are made :func:`canonical`.
    """
    text = F.col(record)
    nested = lambda name: F.transform(F.json_object_keys(F.get_json_object(text, f"$.{name}[0]")), lambda k: F.concat(F.lit(f"{name}[]."), k))
    none = F.array().cast("array<string>")
    lists = sorted({path.split("[")[0] for path in KNOWN if "[" in path})
    paths = F.concat(F.coalesce(F.json_object_keys(text), none), *(F.coalesce(nested(name), none) for name in lists))
    known = F.array_sort(F.array_intersect(paths, F.array(*map(F.lit, KNOWN))))
    field = lambda name: F.get_json_object(text, f"$.{name}")
    turns = F.lit(None).cast(TURNS)
    for layout in LAYOUTS:
        turns = F.when(F.col("fingerprint") == paths_digest(layout.paths), layout.turns(field).cast(TURNS)).otherwise(turns)
    return records.withColumn("fingerprint", F.sha2(F.array_join(known, "\n"), 256)).withColumn("turns", canonical(turns))


def conversation_turns(rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``key, turns`` from a table with one row per turn, ordered by turn, then role and text."""
    said = F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    return rows.groupBy(F.col(key)).agg(F.array_sort(F.collect_list(said)).alias("_said")).select(
        key, F.transform("_said", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")
    )


def nested_paths(schema: T.StructType) -> list[str]:
    """Field paths of a table: column names, and ``column[].field`` for arrays of structs."""
    inner = lambda kind: kind.elementType.names if isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.StructType) else []
    return [path for field in schema for path in [f"{field.name}[]." + name for name in inner(field.dataType)] or [field.name]]


def table_turns(table: DataFrame, key: str = "conv_id") -> DataFrame:
    """``key, turns`` of every conversation in a table of any known layout.

    The fingerprint of the table's nested field paths selects the mapping:
    one turn per row (gathered by :func:`conversation_turns`, roles as they
    are), or one of ``LAYOUTS`` with one conversation per row.  Columns that no
    layout names don't count.  A null list gives null turns; a table of no
    known layout raises ``ValueError``.
    """
    paths = [path for path in nested_paths(table.schema) if path != key]
    if paths_digest([path for path in paths if path in TURN_ROWS]) == paths_digest(TURN_ROWS):
        return conversation_turns(table, key)
    found = paths_digest([path for path in paths if path in KNOWN])
    mapping = {paths_digest(layout.paths): layout.turns for layout in LAYOUTS}.get(found)
    if mapping is None:
        raise ValueError(f"no known conversation layout has the fields {sorted(paths)}")
    field = lambda name: F.col(name) if isinstance(table.schema[name].dataType, T.StringType) else F.to_json(name)
    return table.select(key, canonical(mapping(field).cast(TURNS)).alias("turns"))


def escape(text: Column) -> Column:
    """Put one more backslash into each ``<|``, ``<\\|`` and so on, so that no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def format_turns(conversations: DataFrame, turns: str = "turns", learn: str = "assistant") -> DataFrame:
    """Add ``formatted``, the marked-up conversation, and ``loss_spans``, what a model learns from.

    Each turn reads ``<|im_start|>role``, a line feed, the escaped text,
    ``<|im_end|>`` and a line feed.  A loss span gives the offset and length,
    in characters of ``formatted``, of one turn's text by the role ``learn``.
    Null roles and texts count as empty; null or no turns give an empty string.
    """
    parts = F.transform(
        F.coalesce(F.col(turns), F.array().cast(TURNS)),
        lambda t: F.struct(
            F.concat(F.lit(START), F.replace(escape(F.coalesce(t["role"], F.lit(""))), F.lit("\n"), F.lit(NEWLINE)), F.lit("\n")).alias("head"),
            escape(F.coalesce(t["text"], F.lit(""))).alias("body"),
            F.coalesce(t["role"] == learn, F.lit(False)).alias("learnt"),
        ),
    )
    span = "struct<start:int,length:int>"
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["head"])
        here = F.array(F.struct(start.alias("start"), F.length(part["body"]).alias("length")))
        return F.struct(
            (start + F.length(part["body"]) + len(END) + 1).alias("at"),
            F.when(part["learnt"], F.concat(done["spans"], here)).otherwise(done["spans"]).alias("spans"),
        )

    return (
        conversations.withColumn("_parts", parts)
        .withColumn("formatted", F.array_join(F.transform("_parts", lambda p: F.concat(p["head"], p["body"], F.lit(END + "\n"))), ""))
        .withColumn("loss_spans", F.aggregate("_parts", empty, step, lambda done: done["spans"]))
        .drop("_parts")
    )


def parse_turns(formatted: str | Column) -> Column:
    """The turns of a formatted conversation, as :func:`format_turns` was given them."""
    text = F.col(formatted) if isinstance(formatted, str) else formatted
    marked = F.filter(F.split(text, r"<\|im_start\|>"), lambda part: part != "")

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        body = F.substr(part, F.length(role) + 2, F.length(part) - F.length(role) - 2 - len(END))
        return F.struct(unescape(F.replace(role, F.lit(NEWLINE), F.lit("\n"))).alias("role"), unescape(body).alias("text"))

    return F.transform(marked, turn)


def learnt_text(formatted: str = "formatted", spans: str = "loss_spans") -> Column:
    """All text under the loss mask, unescaped, with nothing between the turns."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substr(F.col(formatted), s["start"] + 1, s["length"]))), "")


def format_digest(rows: DataFrame) -> DataFrame:
    """Format a table of conversations and sum up, from the formatted strings alone, what each one says.

    The table may have any layout that :func:`table_turns` knows.  Null texts
    and roles count as empty; an empty table gives no rows.
    """
    done = format_turns(table_turns(rows)).select("conv_id", "formatted", "loss_spans")
    read = done.withColumn("_turns", parse_turns("formatted")).withColumn("_learnt", learnt_text())
    return read.select(
        "conv_id",
        F.size("_turns").cast(T.LongType()).alias("n_turns"),
        F.sha2(F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("_learnt").cast(T.LongType()).alias("loss_chars"),
        F.sha2("_learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast(T.LongType()).alias("formatted_chars"),
    )


def formatted_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest of every formatted conversation of ``conversations``."""
    return format_digest(spark.read.parquet(f"{tables_dir}/conversations.parquet"))
