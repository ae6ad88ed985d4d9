"""Conversations of any known layout as one marked string with a loss mask.

Datasets store the same conversation as a list of messages, a prompt with its
response, an instruction with an input, or one row per turn. Some hold it in several
ways at once; then the richest counts. The nested field paths of a record's layout are
hashed to a fingerprint, and the fingerprint selects a declared mapping to turns of role
and text. All of it runs as column expressions.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"

# Strings that steer a chat model, here or in other common templates. Inside a text they
# get a backslash behind their first character, and one more if they have some already.
CONTROL = r"(\||/?s>|/?INST\])"
ESCAPED = {"pattern": r"([<\[])(\\*)" + CONTROL, "by": r"$1\\$2$3"}
UNESCAPED = {"pattern": r"([<\[])\\(\\*)" + CONTROL, "by": r"$1$2$3"}

ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """Field paths that a layout always and sometimes has, and its turns as SQL over those fields."""

    paths: tuple[str, ...]
    turns: str
    optional: tuple[str, ...] = ()


# The richest first: a record with the fields of several layouts has the first of them.
LAYOUTS = (
    Layout(("messages[].content", "messages[].role"),
           "transform(messages, m -> struct(m.role as role, m.content as text))"),
    Layout(("conversations[].from", "conversations[].value"),
           "transform(conversations, m -> struct(m.`from` as role, m.value as text))"),
    Layout(("prompt", "response"),
           "array(struct('user' as role, prompt as text), struct('assistant' as role, response as text))"),
    Layout(("completion", "prompt"),
           "array(struct('user' as role, prompt as text), struct('assistant' as role, completion as text))"),
    Layout(("instruction", "output"),
           "array(struct('user' as role, concat_ws('\n\n', instruction, nullif(input, '')) as text), "
           "struct('assistant' as role, output as text))", ("input",)),
    Layout(("role", "text"), "array(struct(role, text))"),
)
FIELDS = ("messages array<struct<role:string,content:string>>", "conversations array<struct<`from`:string,value:string>>",
          "prompt string", "response string", "completion string", "instruction string", "input string", "output string",
          "role string", "text string")


def fingerprint(paths: list[str] | tuple[str, ...]) -> str:
    """Hash of those of ``paths`` that make up the richest layout; other fields don't matter."""
    known = next((layout.paths for layout in LAYOUTS if set(layout.paths) <= set(paths)), ())
    return hashlib.sha256(",".join(sorted(known)).encode()).hexdigest()


def layout_fingerprints() -> dict[str, Layout]:
    return {fingerprint(layout.paths): layout for layout in LAYOUTS}


def schema_paths(schema: T.StructType, prefix: str = "") -> list[str]:
    """Nested field paths of a table's schema; ``[]`` marks what an array holds."""
    paths = []
    for field in schema.fields:
        kind, path = field.dataType, prefix + field.name
        if isinstance(kind, T.ArrayType):
            kind, path = kind.elementType, path + "[]"
        paths += schema_paths(kind, path + ".") if isinstance(kind, T.StructType) else [path]
    return paths


def record_paths(record: Column) -> Column:
    """Nested field paths of one JSON record, from its own fields."""
    fields = F.from_json(record, "map<string,string>")

    def below(key: Column, value: Column) -> Column:
        inner = F.map_keys(F.get(F.from_json(value, "array<map<string,string>>"), 0))
        return F.coalesce(F.transform(inner, lambda k: F.concat(key, F.lit("[]."), k)), F.array(key))

    return F.flatten(F.transform(F.map_entries(fields), lambda e: below(e["key"], e["value"])))


def record_fingerprint(paths: Column) -> Column:
    """``fingerprint`` of a column of paths; null if they make up no layout."""
    layouts = [F.array(*map(F.lit, sorted(layout.paths))) for layout in LAYOUTS]
    known = F.coalesce(*[F.when(F.size(F.array_except(layout, paths)) == 0, layout) for layout in layouts])
    return F.sha2(F.array_join(known, ","), 256)


def table_turns(table: DataFrame, conversation: str = "conv_id", turn: str | None = None) -> DataFrame:
    """Turns (conv_id, turn, role, text) of a table whose columns have one of the layouts.

    ``turn`` names the column that orders rows of one conversation, if it has several.
    A table of no known layout is an error.
    """
    paths = schema_paths(table.schema)
    layout = layout_fingerprints().get(fingerprint(paths))
    if layout is None:
        raise ValueError(f"no mapping for a table with the fields {', '.join(sorted(paths))}")
    missing = {name: F.lit(None).cast("string") for name in layout.optional if name not in table.columns}
    return _exploded(table.withColumns(missing).select(
        F.col(conversation).alias("conv_id"), (F.col(turn) if turn else F.lit(0)).cast("long").alias("_row"),
        F.expr(layout.turns).cast(TURNS).alias("turns")))


def record_turns(records: DataFrame, conversation: str = "conv_id", record: str = "record") -> DataFrame:
    """Turns of JSON records that may each have another layout. ``unread_records`` gives those of no known layout."""
    parsed = records.withColumn("_paths", record_paths(F.col(record)))
    parsed = parsed.select(F.col(conversation).alias("conv_id"), record_fingerprint(F.col("_paths")).alias("_print"),
                            F.from_json(record, ", ".join(dict.fromkeys(FIELDS))).alias("_fields"))
    turns = F.lit(None).cast(TURNS)
    for key, layout in layout_fingerprints().items():
        turns = F.when(F.col("_print") == key, F.expr(layout.turns).cast(TURNS)).otherwise(turns)
    return _exploded(parsed.select("conv_id", "_print", "_fields.*")
                     .select("conv_id", F.lit(0).cast("long").alias("_row"), turns.alias("turns")))


def unread_records(records: DataFrame, conversation: str = "conv_id", record: str = "record") -> DataFrame:
    """Records (conv_id, record, reason) that ``record_turns`` has no mapping for."""
    found = records.select(F.col(conversation).alias("conv_id"), F.col(record).alias("record"),
                           record_paths(F.col(record)).alias("_paths"))
    fields = F.concat(F.lit("no mapping for the fields "), F.array_join(F.array_sort("_paths"), ", "))
    reason = F.when(F.coalesce(F.size("_paths"), F.lit(0)) > 0, fields).otherwise("no JSON object with fields")
    return found.where(record_fingerprint(F.col("_paths")).isNull()).select("conv_id", "record", reason.alias("reason"))


def _exploded(rows: DataFrame) -> DataFrame:
    turns = rows.select("conv_id", "_row", F.posexplode("turns").alias("_place", "_turn"))
    role = F.coalesce(F.lower("_turn.role"), F.lit(""))
    names = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    return turns.select("conv_id", F.struct("_row", "_place").alias("turn"),
                        F.coalesce(names[role], F.col("_turn.role"), F.lit("")).alias("role"),
                        F.coalesce("_turn.text", F.lit("")).alias("text"))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED["pattern"], ESCAPED["by"])


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, UNESCAPED["pattern"], UNESCAPED["by"])


def format_turns(turns: DataFrame) -> DataFrame:
    """One row per conversation: its ``segments`` and their concatenation ``formatted``.

    A turn is a mark, its role, a mark, its text and an end mark. A segment says
    whether training learns from it; only the assistant's texts are learned. Turns of
    equal order are sorted by role and text. Rows are gathered before the shuffle as
    far as each task has them; one conversation has to fit one row.
    """
    def segments(t: Column) -> Column:
        plain, learned = F.lit(False), t["role"] == LEARNED_ROLE
        return F.array(F.struct(F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)).alias("text"), plain.alias("loss")),
                       F.struct(escape(t["text"]).alias("text"), learned.alias("loss")),
                       F.struct(F.lit(END).alias("text"), plain.alias("loss")))

    gathered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    return (gathered.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"))
            .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), "")))


def read_turns(formatted: Column) -> Column:
    """The turns, as structs of role and text, that a formatted string holds."""
    parts = F.split(formatted, r"<\|turn\|>")
    return F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), lambda p: F.struct(
        unescape(F.substring_index(p, TEXT, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(p, TEXT, -1), END, 1)).alias("text")))


def describe_formatted(formatted: DataFrame) -> DataFrame:
    """Counts and digests of conversations, read back from their formatted form."""
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), learned.alias("learned"))
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(listed, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
