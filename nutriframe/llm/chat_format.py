"""Chat records of different layouts to one training format, with DataFrame functions only.

A record is a JSON text.  Its layout is recognised by a fingerprint, the hash of its nested field paths;
the fingerprint selects a declared mapping to canonical turns.  The template marks every turn and escapes
control strings inside roles and texts, so the turns can be read back exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Rest of each control string after its first character; tokenisers treat the last four as special too.
_CONTROL_TAILS = r"(?=\|turn\|>|\|text\|>|\|end\|>|/?s>|/?INST\])"
TURNS = "array<struct<role:string,text:string>>"
#: Names that layouts use for the two speakers and the instructions.
ROLES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant", "chatgpt": "assistant"}


@dataclass(frozen=True)
class Layout:
    """One way to lay out a conversation.

    Either ``turns`` names a list of objects with the fields ``role`` and ``text``, or ``single`` pairs
    roles with top-level text fields, in order.
    """

    turns: str | None = None
    role: str = "role"
    text: str = "content"
    single: tuple[tuple[str, str], ...] = ()

    def paths(self) -> list[str]:
        """The field paths of the layout's records, as ``field_paths`` writes them."""
        if self.turns:
            return [f"OBJECT<{self.turns}:ARRAY<{turn}>>" for turn in (f"OBJECT<{','.join(sorted([self.role, self.text]))}>", "")]
        return [f"OBJECT<{','.join(sorted(field for _, field in self.single))}>"]


LAYOUTS = (
    Layout("messages"),
    Layout("messages", "role", "text"),
    Layout("conversations", "from", "value"),
    Layout("dialog", "speaker", "utterance"),
    Layout(single=(("user", "prompt"), ("assistant", "completion"))),
    Layout(single=(("user", "prompt"), ("assistant", "response"))),
    Layout(single=(("user", "instruction"), ("assistant", "output"))),
    Layout(single=(("system", "input"), ("user", "instruction"), ("assistant", "output"))),
    Layout(single=(("system", "system"), ("user", "prompt"), ("assistant", "response"))),
)


def field_paths(record: Column) -> Column:
    """The nested field names of a JSON text, sorted and without types; null if it is no JSON.

    Scalars and nulls leave no trace but their name, so records of one layout agree whatever they hold.
    """
    schema = F.schema_of_variant(F.try_parse_json(record))
    return F.regexp_replace(F.regexp_replace(schema, r"(: |(?<=ARRAY<))(?!OBJECT<|ARRAY<)[A-Z]+(\(\d+,\s*\d+\))?", ""), r"[\s`]", "")


def _known_paths(paths: Column, layouts: tuple[Layout, ...]) -> Column:
    """Field paths without the fields, nested ones included, that no layout names."""
    names = {n for x in layouts for n in ((x.turns, x.role, x.text) if x.turns else [field for _, field in x.single])}
    inner = "[^<>]*+"
    for _ in range(8):
        inner = f"(?:[^<>]++|<{inner}>)*+"
    known = "|".join(rf"\Q{n}\E" for n in sorted(names))
    others = rf"(?<=[<,])(?!(?:{known})[,:>])[^<>,:]+(?::[A-Z]+<{inner}>)?(?:,|(?=>))"
    return F.regexp_replace(F.regexp_replace(paths, others, ""), ",(?=>)", "")


def fingerprint(record: Column) -> Column:
    """64-bit hash of the record's nested field paths."""
    return F.xxhash64(field_paths(record))


def canonical_turns(record: Column, layouts: tuple[Layout, ...] = LAYOUTS, roles: Mapping[str, str] = ROLES) -> Column:
    """The record's turns as an array of (role, text); null for an unknown layout.

    The layout is chosen by the hash of the field paths that layouts name, so ids and other metadata in a
    record or a turn do no harm.  A missing text is empty; a missing role is the empty role.
    """
    names = F.create_map(*[F.lit(x) for pair in roles.items() for x in pair]) if roles else None
    known, out = F.xxhash64(_known_paths(field_paths(record), layouts)), F.lit(None).cast(TURNS)

    def turn(layout: Layout) -> Callable[[Column], Column]:
        role = lambda t: F.coalesce(*([names[t[layout.role]]] if roles else []), t[layout.role], F.lit(""))
        return lambda t: F.struct(role(t).alias("role"), F.coalesce(t[layout.text], F.lit("")).alias("text"))

    for layout in reversed(layouts):
        if layout.turns:
            raw = F.from_json(record, f"`{layout.turns}` array<struct<`{layout.role}`:string,`{layout.text}`:string>>")
            turns = F.transform(F.coalesce(raw[layout.turns], F.array()), turn(layout))
        else:
            raw = F.from_json(record, ", ".join(f"`{field}` string" for _, field in layout.single))
            turns = F.array(*[F.struct(F.lit(name).alias("role"), F.coalesce(raw[field], F.lit("")).alias("text")) for name, field in layout.single])
        out = F.when(known.isin([F.xxhash64(F.lit(p)) for p in layout.paths()]), turns).otherwise(out)
    return out


def escaped(text: Column) -> Column:
    """Put a backslash after the first character of every control string, escaped ones included."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL_TAILS, r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL_TAILS, "$1$2")


def segments(turns: Column) -> Column:
    """The formatted conversation as an array of (text, loss); assistant texts bear loss, marks do not."""
    part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    return F.flatten(F.transform(turns, lambda t: F.array(
        part(F.concat(F.lit(TURN), escaped(t["role"]), F.lit(TEXT)), F.lit(False)),
        part(escaped(t["text"]), t["role"] == "assistant"),
        part(F.lit(END), F.lit(False)),
    )))


def format_records(
    records: DataFrame, record: str = "record", layouts: tuple[Layout, ...] = LAYOUTS, roles: Mapping[str, str] = ROLES,
) -> DataFrame:
    """Return conv_id, fingerprint, the segments with the loss mask, and the formatted text.

    ``roles`` renames speakers; others keep their names.

    ``records`` holds conv_id and a JSON text.  Records that are no JSON or have an unknown layout are kept
    with null output, so that they can be counted by fingerprint and given a mapping.  A record without turns
    gives an empty text.
    """
    found = records.select("conv_id", fingerprint(F.col(record)).alias("fingerprint"), segments(canonical_turns(F.col(record), layouts, roles)).alias("segments"))
    return found.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def parse_turns(formatted: Column) -> Column:
    """Read the turns back from a formatted text; the exact inverse of the template."""
    parts = F.filter(F.split(formatted, r"<\|end\|>"), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        unescaped(F.substring_index(F.substring_index(p, TEXT, 1), TURN, -1)).alias("role"),
        unescaped(F.substring_index(p, TEXT, -1)).alias("text"),
    ))


def loss_text(parts: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    return F.array_join(F.transform(F.filter(parts, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
