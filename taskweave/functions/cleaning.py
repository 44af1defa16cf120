"""Column expressions that clean free-text task vocabulary.

Every function returns a ``Column`` built from Spark built-ins only, so a
cleaning step stays inside whole-stage code generation and costs one
projection however many rows flow through it.

Three dialects exist because three writers of the task tables cleaned
values differently, and stored data carries the marks of each:

* ``sync``      - values captured from the page feed;
* ``bulk``      - values loaded from staged CSV / JSONL rows;
* ``unify`` / ``migration`` - in-place rewrites of stored rows.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from taskweave.functions.vocab import P1_FORMS, P2_FORMS, P3_FORMS, SLOT_EMOJI, SLOTS

ColumnOrName = Column | str

# Code points above ASCII that have Unicode's Emoji property (hexadecimal).
EMOJI = """
    A9 AE 203C 2049 2122 2139 2194-2199 21A9-21AA 231A-231B 2328 23CF 23E9-23F3 23F8-23FA 24C2
    25AA-25AB 25B6 25C0 25FB-25FE 2600-2604 260E 2611 2614-2615 2618 261D 2620 2622-2623 2626
    262A 262E-262F 2638-263A 2640 2642 2648-2653 265F-2660 2663 2665-2666 2668 267B 267E-267F
    2692-2697 2699 269B-269C 26A0-26A1 26A7 26AA-26AB 26B0-26B1 26BD-26BE 26C4-26C5 26C8
    26CE-26CF 26D1 26D3-26D4 26E9-26EA 26F0-26F5 26F7-26FA 26FD 2702 2705 2708-270D 270F 2712
    2714 2716 271D 2721 2728 2733-2734 2744 2747 274C 274E 2753-2755 2757 2763-2764 2795-2797
    27A1 27B0 27BF 2934-2935 2B05-2B07 2B1B-2B1C 2B50 2B55 3030 303D 3297 3299 1F004 1F0CF
    1F170-1F171 1F17E-1F17F 1F18E 1F191-1F19A 1F1E6-1F1FF 1F201-1F202 1F21A 1F22F 1F232-1F23A
    1F250-1F251 1F300-1F321 1F324-1F393 1F396-1F397 1F399-1F39B 1F39E-1F3F0 1F3F3-1F3F5
    1F3F7-1F4FD 1F4FF-1F53D 1F549-1F54E 1F550-1F567 1F56F-1F570 1F573-1F57A 1F587 1F58A-1F58D
    1F590 1F595-1F596 1F5A4-1F5A5 1F5A8 1F5B1-1F5B2 1F5BC 1F5C2-1F5C4 1F5D1-1F5D3 1F5DC-1F5DE
    1F5E1 1F5E3 1F5E8 1F5EF 1F5F3 1F5FA-1F64F 1F680-1F6C5 1F6CB-1F6D2 1F6D5-1F6D9 1F6DC-1F6E5
    1F6E9 1F6EB-1F6EC 1F6F0 1F6F3-1F6FC 1F7E0-1F7EB 1F7F0 1F90C-1F93A 1F93C-1F945 1F947-1F9FF
    1FA70-1FA7C 1FA80-1FAC6 1FAC8 1FACC-1FADD 1FADF-1FAEB 1FAEF-1FAFA
"""
EMOJI_CLASS = "".join(re.sub("[0-9A-F]+", r"\\x{\g<0>}", EMOJI).split())

# Leading run removed from a focus-slot text before matching: emoji, keycap
# characters (digits, '#', '*'), white space and the byte-order mark.
SLOT_PREFIX_PATTERN = rf"^[#*0-9{EMOJI_CLASS}\s\p{{Z}}\x{{FEFF}}]+"
# Trailing white space, in the wide sense of JavaScript's trim().
TRAILING_SPACE_PATTERN = r"[\s\p{Z}\x{FEFF}]+$"
LEADING_SPACE_PATTERN = r"^[\s\p{Z}\x{FEFF}]+"

# A status value carrying one of these code points is read case-sensitively
# by the sync dialect (emoji block U+1F400-U+1F7FF, check mark, pause sign,
# emoji variation selector).
STATUS_EMOJI_PATTERN = r"[\x{1F400}-\x{1F7FF}\x{2705}\x{23F8}\x{FE0F}]"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _any(conditions: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions)


def blank_to_null(c: ColumnOrName) -> Column:
    """Empty text becomes NULL (JavaScript's falsy default)."""
    return F.nullif(_col(c), F.lit(""))


def js_trim(c: ColumnOrName) -> Column:
    """Trim white space on both sides, Unicode spaces and BOM included."""
    inner = F.regexp_replace(_col(c), LEADING_SPACE_PATTERN, "")
    return F.regexp_replace(inner, TRAILING_SPACE_PATTERN, "")


def clean_priority(c: ColumnOrName, dialect: str = "sync") -> Column:
    """Map free-text priority to P0-P3.

    The first case-insensitive substring hit wins: p0 / urgent -> P0,
    p1 / high -> P1, p2 / medium -> P2, p3 / low -> P3, anything else P2.
    ``sync`` also accepts the fire, yellow and green circle emoji for P1, P2
    and P3 and gives NULL for NULL or empty text; ``bulk`` gives P2 for NULL;
    ``unify`` keeps NULL as NULL.
    """
    if dialect not in ("sync", "bulk", "unify"):
        raise ValueError(f"unknown priority dialect: {dialect}")
    value = _col(c)
    low = F.lower(value)
    emoji = dialect == "sync"

    def hits(words: Sequence[str], glyph: str | None = None) -> Column:
        terms = list(words) + ([glyph] if emoji and glyph else [])
        return _any([low.contains(t) for t in terms])

    mapped = (
        F.when(hits(["p0", "urgent"]), F.lit("P0"))
        .when(hits(["p1", "high"], "🔥"), F.lit("P1"))
        .when(hits(["p2", "medium"], "🟡"), F.lit("P2"))
        .when(hits(["p3", "low"], "🟢"), F.lit("P3"))
        .otherwise(F.lit("P2"))
    )
    if dialect == "sync":
        return F.when(value.isNull() | (value == ""), F.lit(None).cast("string")).otherwise(mapped)
    if dialect == "bulk":
        return F.when(value.isNull(), F.lit("P2")).otherwise(mapped)
    return F.when(value.isNull(), F.lit(None).cast("string")).otherwise(mapped)


# Stored spellings rewritten by the migration dialect (exact, case-sensitive).
MIGRATION_IN_PROGRESS = ("🔄 In Progress", "in_progress", "In progress", "in progress")
MIGRATION_DONE = ("✅ Done", "completed", "Complete", "complete")
MIGRATION_ON_HOLD = ("⏸️ On Hold", "on_hold", "On hold", "on hold")


def clean_status(c: ColumnOrName, dialect: str = "sync") -> Column:
    """Map free-text status to To Do / In Progress / Done / On Hold.

    ``sync``: NULL or empty gives NULL.  A value holding a status emoji is
    matched case-sensitively (On Hold, In Progress, Done or Complete);
    other values by lower-case substrings (hold, progress, done /
    complete).  ``bulk``: prefix and equality rules on the lower-cased
    value, NULL gives To Do.  ``migration``: exact spellings only.  The
    fallback is always To Do.
    """
    value = _col(c)
    if dialect == "sync":
        low = F.lower(value)
        emoji_rule = (
            F.when(value.contains("On Hold"), F.lit("On Hold"))
            .when(value.contains("In Progress"), F.lit("In Progress"))
            .when(value.contains("Done") | value.contains("Complete"), F.lit("Done"))
            .otherwise(F.lit("To Do"))
        )
        return (
            F.when(value.isNull() | (value == ""), F.lit(None).cast("string"))
            .when(value.rlike(STATUS_EMOJI_PATTERN), emoji_rule)
            .when(low.contains("hold"), F.lit("On Hold"))
            .when(low.contains("progress"), F.lit("In Progress"))
            .when(low.contains("done") | low.contains("complete"), F.lit("Done"))
            .otherwise(F.lit("To Do"))
        )
    if dialect == "bulk":
        low = F.lower(value)
        return (
            F.when(value.isNull(), F.lit("To Do"))
            .when(
                low.startswith("in progress") | value.startswith("🔄") | (low == "in_progress"),
                F.lit("In Progress"),
            )
            .when(low.isin("done", "complete", "completed") | value.startswith("✅"), F.lit("Done"))
            .when(low.isin("on hold", "on_hold") | value.startswith("⏸"), F.lit("On Hold"))
            .otherwise(F.lit("To Do"))
        )
    if dialect == "migration":
        return (
            F.when(value.isin("To Do", "In Progress", "Done", "On Hold"), value)
            .when(value.isin(*MIGRATION_IN_PROGRESS), F.lit("In Progress"))
            .when(value.isin(*MIGRATION_DONE), F.lit("Done"))
            .when(value.isin(*MIGRATION_ON_HOLD), F.lit("On Hold"))
            .otherwise(F.lit("To Do"))
        )
    raise ValueError(f"unknown status dialect: {dialect}")


def strip_slot_prefix(c: ColumnOrName) -> Column:
    """Remove a leading run of emoji, keycap characters and spaces, then trim."""
    stripped = F.regexp_replace(_col(c), SLOT_PREFIX_PATTERN, "")
    return F.regexp_replace(stripped, TRAILING_SPACE_PATTERN, "")


# One leading emoji (with its optional variation selector) and the space
# after it, as in the display spellings of the slots.
EMOJI_SPACE_PREFIX_PATTERN = rf"^[{EMOJI_CLASS}]\x{{FE0F}}?\s"


def drop_emoji_prefix(c: ColumnOrName) -> Column:
    """Remove one leading emoji and the space after it; other text is left
    exactly as it is."""
    return F.regexp_replace(_col(c), EMOJI_SPACE_PREFIX_PATTERN, "")


def canonical_slot_for_hash(c: ColumnOrName, slots: Sequence[str] = SLOTS) -> Column:
    """Stripped slot text, replaced by a slot's spelling on an exact
    case-insensitive match; empty text for NULL or empty input."""
    stripped = strip_slot_prefix(c)
    low = F.lower(stripped)
    canonical = F.coalesce(*[F.when(low == s.lower(), F.lit(s)) for s in slots], stripped)
    value = _col(c)
    return F.when(value.isNull() | (value == ""), F.lit("")).otherwise(canonical)


def match_slot(c: ColumnOrName, dialect: str = "sync", slots: Sequence[str] = SLOTS) -> Column:
    """Match free slot text to one of ``slots`` (given in day order).

    ``sync`` strips an emoji prefix first, then tries an exact
    case-insensitive match, then the first slot containing the text, then
    the first slot where either text contains the other.  Text stripped to
    nothing therefore matches the first slot.  ``bulk`` does not strip and
    goes from the exact match straight to containment either way.  Text is
    literal (no wildcards); ties go to day order; NULL or empty gives NULL.
    The slot list is a small vocabulary, so matching is a per-row
    expression rather than a join.
    """
    value = _col(c)
    text = strip_slot_prefix(js_trim(value)) if dialect == "sync" else value
    if dialect not in ("sync", "bulk"):
        raise ValueError(f"unknown slot dialect: {dialect}")
    low = F.lower(text)
    exact = [F.when(low == s.lower(), F.lit(s)) for s in slots]
    slot_has_text = [F.when(F.lit(s.lower()).contains(low), F.lit(s)) for s in slots]
    either = [
        F.when(F.lit(s.lower()).contains(low) | low.contains(s.lower()), F.lit(s)) for s in slots
    ]
    tiers = exact + (slot_has_text if dialect == "sync" else []) + either
    return F.when(value.isNull() | (value == ""), F.lit(None).cast("string")).otherwise(
        F.coalesce(*tiers)
    )


def slot_emoji_variant(c: ColumnOrName, slots: Sequence[str] = SLOTS,
                       emoji: dict[str, str] | None = None) -> Column:
    """Display spelling "<emoji> <slot>" of a plain slot; NULL otherwise."""
    table = emoji or SLOT_EMOJI
    value = _col(c)
    return F.coalesce(*[F.when(value == s, F.lit(f"{table[s]} {s}")) for s in slots])


def plain_slot(c: ColumnOrName, slots: Sequence[str] = SLOTS,
               emoji: dict[str, str] | None = None) -> Column:
    """The plain slot for one of the exact emoji display spellings, else the
    value unchanged."""
    table = emoji or SLOT_EMOJI
    value = _col(c)
    return F.coalesce(*[F.when(value == f"{table[s]} {s}", F.lit(s)) for s in slots], value)


def rank_priority(c: ColumnOrName) -> Column:
    """Sort rank of a stored priority: P1 forms 1, P2 forms 2, P3 forms 3,
    anything else (P0 included) 4."""
    value = _col(c)
    return (
        F.when(value.isin(*P1_FORMS), 1)
        .when(value.isin(*P2_FORMS), 2)
        .when(value.isin(*P3_FORMS), 3)
        .otherwise(4)
    )
