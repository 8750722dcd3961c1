"""Chat formatting: turn records of many layouts into one marked-up text per conversation.

Instruction data comes as lists of messages, as prompt and response fields, or as instructions with inputs.  Each record
is JSON.  The paths of its nested fields are hashed, and the hash selects a declarative mapping to a list
of turns.  Only fields that some mapping reads count, so ids, scores and other extras don't matter.

The text is kept as segments that say whether a model should learn from them: only what an assistant wrote.  Control
strings inside turns are escaped with a backslash after their first character, which reading them back undoes.

Defined results for unusual rows: null texts and roles are empty; null and malformed records, and those of an unknown
layout, have a null ``layout`` and no turns; repeated rows are formatted alike.  In a table with a row per turn, repeated
rows are turns of their own, rows without a turn number come last, and ties are ordered by role and text.  A
conversation is one training example, so it must fit into one row, as a text must.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, functions as F

from fleetops.llm.common import stored

OPEN, CLOSE = "[INST]", "[/INST]"  # around a turn to read
LEARN, LEARNT = "<s>", "</s>"  # around a turn to learn
# A control string, split after its first character, with the backslashes that earlier escapes put there.
CONTROL = r"([\[<])(\\*)(/?INST\]|/?s>)"
ESCAPED = r"([\[<])\\(\\*)(/?INST\]|/?s>)"
LEARNT_ROLE = "assistant"
TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class MessageList:
    """A layout with a list of messages, and other names for some roles."""

    field: str
    role: str
    text: str
    roles: tuple[tuple[str, str], ...] = ()

    def paths(self) -> tuple[list[str], list[str]]:
        """Fields that are always there, and those that may be missing."""
        return [self.field], [f"{self.field}[].{self.role}", f"{self.field}[].{self.text}"]

    def turns(self, record: Column) -> Column:
        kind = f"array<struct<`{self.role}`:string,`{self.text}`:string>>"

        def turn(message: Column) -> Column:
            role = reduce(lambda out, names: out.when(message[self.role] == names[0], names[1]), self.roles,
                          F.when(F.lit(False), "")).otherwise(message[self.role])
            return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(message[self.text], F.lit("")).alias("text"))

        return F.transform(F.try_variant_get(record, f"$.{self.field}", kind), turn)


@dataclass(frozen=True)
class TurnFields:
    """A layout with a field per turn, in the order of the turns; the first field of ``needed`` tells layouts apart."""

    needed: tuple[str, ...]
    fields: tuple[tuple[str, str], ...]

    def paths(self) -> tuple[list[str], list[str]]:
        return list(self.needed), [name for name, _ in self.fields if name not in self.needed]

    def turns(self, record: Column) -> Column:
        text = lambda name: F.try_variant_get(record, f"$.{name}", "string")
        turns = F.array(*[F.struct(F.lit(role).alias("role"), text(name).alias("text")) for name, role in self.fields])
        return F.filter(turns, lambda turn: turn["text"].isNotNull())


LAYOUTS = {
    "messages": MessageList("messages", "role", "content"),
    "dialogue": MessageList("conversations", "from", "value", (("human", "user"), ("gpt", "assistant"))),
    "instruction": TurnFields(("instruction",), (("system", "system"), ("instruction", "user"), ("input", "user"),
                                                 ("output", "assistant"))),
    "prompt": TurnFields(("prompt",), (("prompt", "user"), ("response", "assistant"))),
}


def fingerprint(paths: Column) -> Column:
    return F.xxhash64(F.array_join(F.array_sort(paths), "\n"))


def field_paths(record: Column) -> Column:
    """Paths of a record's fields, and of the fields of objects in its lists."""
    fields = F.map_entries(F.try_variant_get(record, "$", "map<string,variant>"))

    def below(field: Column) -> Column:
        items = F.coalesce(F.try_variant_get(field["value"], "$", "array<map<string,variant>>"),
                           F.array().cast("array<map<string,variant>>"))
        names = F.array_distinct(F.flatten(F.transform(items, lambda item: F.coalesce(F.map_keys(item), F.array()))))
        return F.concat(F.array(field["key"]), F.transform(names, lambda name: F.concat(field["key"], F.lit("[]."), name)))

    return F.flatten(F.transform(fields, below))


def layout_of(record: Column) -> Column:
    """Name of the layout whose fields the record has."""
    known, by_hash = set(), []
    for name, layout in LAYOUTS.items():
        needed, optional = layout.paths()
        known.update(needed, optional)
        for size in range(len(optional) + 1):
            for some in combinations(optional, size):
                by_hash += [fingerprint(F.array(*map(F.lit, [*needed, *some]))), F.lit(name)]
    seen = F.array_intersect(field_paths(record), F.array(*map(F.lit, sorted(known))))
    return F.try_element_at(F.create_map(*by_hash), fingerprint(seen))


def canonical_turns(records: DataFrame, column: str = "record") -> DataFrame:
    """Replace the JSON texts of ``column`` by their ``layout`` and ``turns``."""
    parsed = records.withColumn("_record", F.try_parse_json(column))
    parsed = parsed.withColumn("layout", layout_of(F.col("_record")))
    turns = reduce(lambda out, item: out.when(F.col("layout") == item[0], item[1].turns(F.col("_record"))), LAYOUTS.items(),
                   F.when(F.lit(False), F.lit(None).cast(TURNS)))
    return parsed.withColumn("turns", F.coalesce(turns, F.array().cast(TURNS))).drop("_record", column)


def gathered(rows: DataFrame) -> DataFrame:
    """(conv_id, record) from a table with a row per turn: conv_id, turn, role, text."""
    turn = F.struct(F.col("turn").isNull().alias("last"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("content"))
    messages = F.transform(F.array_sort(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["content"].alias("content")))
    return rows.groupBy("conv_id").agg(F.to_json(F.struct(messages.alias("messages"))).alias("record"))


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(CONTROL), F.lit(r"$1\\$2$3"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(ESCAPED), F.lit("$1$2$3"))


def segments(turns: Column) -> Column:
    """The marked-up turns, cut where a model's learning starts or stops."""
    part = lambda text, learn: F.struct(text.alias("text"), F.lit(learn).alias("learn"))

    def marked(turn: Column) -> Column:
        # A line feed ends the role, so one inside it is written as a control string of its own.
        role, text = F.replace(escaped(turn["role"]), F.lit("\n"), F.lit(LEARN)), escaped(turn["text"])
        read = F.array(part(F.concat(F.lit(OPEN), role, F.lit("\n"), text, F.lit(CLOSE)), False))
        learn = F.array(part(F.concat(F.lit(LEARN), role, F.lit("\n")), False), part(text, True), part(F.lit(LEARNT), False))
        return F.when(turn["role"] == LEARNT_ROLE, learn).otherwise(read)

    return F.flatten(F.transform(turns, marked))


def formatted_text(parts: Column) -> Column:
    return F.array_join(F.transform(parts, lambda part: part["text"]), "")


def learnt_text(parts: Column) -> Column:
    """All text that a model learns from, without escapes."""
    return F.array_join(F.transform(F.filter(parts, lambda part: part["learn"]), lambda part: unescaped(part["text"])), "")


def turns_in(formatted: Column) -> Column:
    """The turns of a formatted conversation."""
    closing = r"\[/INST\]|</s>"
    pieces = F.filter(F.split(formatted, closing, -1), lambda piece: piece != "")

    def turn(piece: Column) -> Column:
        line_end = F.locate("\n", piece)
        opening = F.when(F.startswith(piece, F.lit(OPEN)), len(OPEN)).otherwise(len(LEARN))
        role = F.substring(piece, opening + 1, line_end - opening - 1)
        return F.struct(unescaped(F.replace(role, F.lit(LEARN), F.lit("\n"))).alias("role"),
                        unescaped(F.substring(piece, line_end + 1, F.length(piece))).alias("text"))

    return F.transform(pieces, turn)


def formatted_conversations(records: DataFrame) -> DataFrame:
    """(conv_id, layout, segments) per record of (conv_id, record)."""
    return canonical_turns(records).select("conv_id", "layout", segments(F.col("turns")).alias("segments"))


def chat_report(records: DataFrame) -> DataFrame:
    """Turns and learnt text of every conversation, read back from the written output."""
    written = stored(formatted_conversations(records), "formatted-chats")
    whole = written.select("conv_id", learnt_text(F.col("segments")).alias("learnt"), formatted_text(F.col("segments")).alias("whole"))
    read = whole.withColumn("turns", turns_in(F.col("whole")))
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                       F.length("whole").cast("long").alias("formatted_chars"))
