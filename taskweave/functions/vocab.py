"""Fixed vocabularies of the task hierarchy.

These are the values stored in and expected by the task tables.  Jobs take
them as default arguments so a deployment with other spellings can pass its
own.
"""

from __future__ import annotations

# Canonical task statuses.
STATUSES = ("To Do", "In Progress", "Done", "On Hold")

# Status spellings that mean a task is finished.
DONE_STATUSES = ("Done", "✅ Done", "completed")

# Finished or parked: a task with one of these statuses is not open.
# Plain "On Hold" is deliberately absent, so it still counts as open.
CLOSED_STATUSES = ("Done", "✅ Done", "completed", "on_hold", "⏸️ On Hold")

# Statuses excluded from the time-blocking list (emoji spellings only).
BLOCKING_EXCLUDED_STATUSES = ("✅ Done", "⏸️ On Hold")

# Priority spellings counted as P1, P2 and P3 in reports (plain and emoji).
P1_FORMS = ("P1", "🔴 P1")
P2_FORMS = ("P2", "🟡 P2")
P3_FORMS = ("P3", "🟢 P3")

# Project statuses that mean a project is finished.
PROJECT_COMPLETE_STATUSES = ("Complete", "✅ Complete", "completed")

# Domain names (exact, lower case) that make a task "business" work.
BUSINESS_DOMAINS = ("work", "finance", "learning")

# The seven focus slots of a day, in day order, with their display emoji.
SLOTS = (
    "Morning Routine",
    "Deep Work Block 1",
    "Admin Block 1",
    "Recharge & Rest",
    "Deep Work Block 2",
    "Admin Block 2",
    "Shutdown Routine",
)
SLOT_EMOJI = {
    "Morning Routine": "🌅",
    "Deep Work Block 1": "🎯",
    "Admin Block 1": "📋",
    "Recharge & Rest": "🔋",
    "Deep Work Block 2": "🎯",
    "Admin Block 2": "📋",
    "Shutdown Routine": "🌙",
}

# Log levels in increasing severity.
LOG_LEVELS = ("debug", "info", "warn", "error", "fatal")
