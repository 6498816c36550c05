"""Chat formatting: records of unlike layouts become canonical turns, then one training string each.

A record's layout is recognised by its schema fingerprint, the hash of its nested field
paths.  Each known fingerprint selects a declarative mapping to turns; a new layout
needs a new entry in ``LAYOUTS`` and no code.

The string marks each turn as ``<|im_start|>role<|im_sep|>text<|im_end|>``.  Inside
roles and texts every ``<|`` gets a backslash between its two characters (one more if
there are some already), so no text can forge a marker and every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

START, SEP, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

# layout name -> where its turns are: a list field with a role and a text field per
# element, or single text fields, each with the role that speaks it.
LAYOUTS = {
    "messages": {"list": "messages", "role": "role", "text": "content"},
    "conversations": {"list": "conversations", "role": "from", "text": "value"},
    "turns": {"list": "turns", "role": "role", "text": "text"},
    "prompt_response": {"fields": {"prompt": "user", "response": "assistant"}},
    "prompt_completion": {"fields": {"prompt": "user", "completion": "assistant"}},
    "instruction": {"fields": {"instruction": "user", "output": "assistant"}},
    "instruction_input": {"fields": {"instruction": "system", "input": "user", "output": "assistant"}},
}

# speaker names that some layouts use, and the canonical role of each
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant"}


def layout_paths(layout: dict) -> list[str]:
    if "list" in layout:
        return sorted(f"{layout['list']}[].{layout[part]}" for part in ("role", "text"))
    return sorted(layout["fields"])


def _layout_schema(layout: dict) -> str:
    if "list" in layout:
        return f"{layout['list']} array<struct<`{layout['role']}`: string, `{layout['text']}`: string>>"
    return ", ".join(f"`{name}` string" for name in layout["fields"])


def schema_paths(schema: DataType, prefix: str = "") -> list[str]:
    """Sorted nested field paths of a schema, list elements marked ``[]``."""
    if isinstance(schema, StructType):
        return sorted(p for f in schema.fields for p in schema_paths(f.dataType, f"{prefix}.{f.name}" if prefix else f.name))
    if isinstance(schema, ArrayType):
        return schema_paths(schema.elementType, f"{prefix}[]")
    return [prefix]


def _json_paths(record: Column) -> Column:
    """Nested field paths of a JSON object, in the form of ``schema_paths``; null if it isn't valid JSON."""
    shape = F.schema_of_variant(F.try_parse_json(record))
    listed = F.regexp_extract_all(shape, F.lit(r"([^<>:, ]+): (?:ARRAY<OBJECT<([^<>]*)>>|[A-Z]+(?:\([0-9,]+\))?)"), F.lit(0))
    return F.array_sort(
        F.flatten(
            F.transform(
                listed,
                lambda field: F.when(
                    field.contains("ARRAY<OBJECT<"),
                    F.transform(
                        F.regexp_extract_all(F.regexp_extract(field, r"OBJECT<([^<>]*)>", 1), F.lit(r"([^:, ]+): "), F.lit(1)),
                        lambda inner: F.concat(F.substring_index(field, ":", 1), F.lit("[]."), inner),
                    ),
                ).otherwise(F.array(F.substring_index(field, ":", 1))),
            )
        )
    )


def fingerprint(paths: Column) -> Column:
    """The hash of a sorted array of nested field paths."""
    return F.xxhash64(F.array_join(paths, "\n"))


def layout_of(paths: Column) -> Column:
    """The name of the layout whose fingerprint the sorted field paths have; null if none has it."""
    known = [(fingerprint(F.array(*map(F.lit, layout_paths(layout)))), F.lit(name)) for name, layout in LAYOUTS.items()]
    return F.try_element_at(F.create_map(*[part for pair in known for part in pair]), fingerprint(paths))


def _turns(record: Column, layout: dict) -> Column:
    def turn(role: Column, text: Column) -> Column:
        role = F.coalesce(role, F.lit(""))
        for name, canonical in ROLE_NAMES.items():
            role = F.when(role == name, canonical).otherwise(role)
        return F.struct(role.alias("role"), F.coalesce(text, F.lit("")).alias("text"))

    if "list" in layout:
        return F.transform(record[layout["list"]], lambda m: turn(m[layout["role"]], m[layout["text"]]))
    return F.array(*[turn(F.lit(role), record[name]) for name, role in layout["fields"].items()])


def turns_of_json(records: DataFrame, record: str = "record") -> DataFrame:
    """Add ``layout`` and ``turns`` to a table of JSON objects that may each have another layout.

    A record that is null, isn't valid JSON or has an unknown fingerprint keeps its row, with both null.
    """
    turns = F.lit(None).cast("array<struct<role: string, text: string>>")
    for name, layout in LAYOUTS.items():
        turns = F.when(F.col("layout") == name, _turns(F.from_json(record, _layout_schema(layout)), layout)).otherwise(turns)
    return records.withColumn("layout", layout_of(_json_paths(F.col(record)))).withColumn("turns", turns)


def turns_of_table(records: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` and ``turns`` of a table whose other columns have one of the known layouts.

    The fingerprint of the table's own schema selects the mapping; an unknown one raises ValueError with the paths found.
    """
    schema = StructType([f for f in records.schema.fields if f.name not in keep])
    paths = schema_paths(schema)
    name = records.sparkSession.range(1).select(layout_of(F.array(*map(F.lit, paths)))).first()[0]
    if name is None:
        raise ValueError(f"no mapping for records with the fields {paths}")
    record = F.struct(*[F.col(f"`{f.name}`") for f in schema.fields])
    return records.select(*keep, _turns(record, LAYOUTS[name]).alias("turns"))


def gather_turns(rows: DataFrame) -> DataFrame:
    """One record per ``conv_id`` from a table with a row per turn (conv_id, turn, role, text), ordered by turn.

    Rows that share a turn number are ordered by role and text; repeated rows all stay;
    null turn numbers come first.  A conversation's rows meet in one task, as its string does.
    """
    said = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    return rows.groupBy("conv_id").agg(F.transform(said, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_turns(conversations: DataFrame, learn: str = "assistant") -> DataFrame:
    """Replace ``turns`` by ``segments`` and their concatenation ``formatted``.

    A segment is a piece of the string with its loss mask: ``learn`` is true for the
    texts of the role ``learn`` alone.  No turns give an empty string.
    """
    segments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                F.struct(F.concat(F.lit(START), escape(t["role"]), F.lit(SEP)).alias("text"), F.lit(False).alias("learn")),
                F.struct(escape(t["text"]).alias("text"), (t["role"] == learn).alias("learn")),
                F.struct(F.lit(END).alias("text"), F.lit(False).alias("learn")),
            ),
        )
    )
    return conversations.withColumn("segments", segments).drop("turns").withColumn("formatted", F.array_join(F.col("segments.text"), ""))


def parse_formatted(formatted: Column) -> Column:
    """The turns of a formatted string, texts unescaped."""
    pieces = F.split(formatted, END.replace("|", r"\|"))
    whole = F.slice(pieces, F.lit(1), F.size(pieces) - 1)

    def turn(piece: Column) -> Column:
        parts = F.split(piece, SEP.replace("|", r"\|"), 2)
        return F.struct(unescape(F.substr(parts[0], F.lit(len(START) + 1))).alias("role"), unescape(parts[1]).alias("text"))

    return F.transform(whole, turn)


def formatted_digest(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and sum them up: turns, text under the loss mask, length."""
    turns = parse_formatted(F.col("formatted"))
    learnt = F.array_join(F.transform(F.filter("segments", lambda s: s["learn"]), lambda s: unescape(s["text"])), "")
    return formatted.select("conv_id", turns.alias("turns"), learnt.alias("learnt"), F.length("formatted").cast("long").alias("formatted_chars")).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def format_turn_rows(rows: DataFrame) -> DataFrame:
    """Format a table of turn rows and return the digest of each conversation as read back."""
    return formatted_digest(format_turns(turns_of_table(gather_turns(rows), ["conv_id"])))
