"""Station name normalization: display labels, merge keys and embedded notes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    collate,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    substr,
    transform,
    trim,
)

# Matches a note from "[" to the next "]", with no line feed in between.
NOTE_PATTERN = r"\[([^\]\n]*+)\]"
CHANGE_PREFIX = "change:"


def is_present(name: str) -> Column:
    """Return whether a string column is non-null and non-empty; whitespace counts as present."""
    return col(name).isNotNull() & (col(name) != "")


def squeeze(text: Column | str) -> Column:
    """Collapse each run of Unicode whitespace to a single space, then trim."""
    return trim(regexp_replace(text, r"(?U)\s+", " "))


def lower_case(text: Column | str) -> Column:
    """Lowercase using the Unicode root locale, so keys do not depend on the executor locale."""
    return lower(collate(text, "UNICODE")).cast("string")


def fold(text: Column | str) -> Column:
    """Normalize free text for comparison by collapsing whitespace and lowercasing."""
    return lower_case(squeeze(text))


def station_label(name: Column | str) -> Column:
    """Return the display name, with notes removed, whitespace collapsed and case preserved."""
    return squeeze(regexp_replace(name, NOTE_PATTERN, ""))


def station_key(name: Column | str) -> Column:
    """Return the canonical key shared by a station's name variants: its lowercased label."""
    return lower_case(station_label(name))


def base_key(key: Column | str) -> Column:
    """Strip any unclosed change note and parenthesized text from a station key."""
    before_note = regexp_replace(key, rf"(?s)\[?{CHANGE_PREFIX}.*", "")
    return squeeze(regexp_replace(before_note, r"\([^)]*+\)", ""))


def announced_lines(name: Column | str) -> Column:
    """Extract the distinct normalized line names from a name's ``[Change: a, b]`` notes."""
    notes = transform(regexp_extract_all(name, lit(NOTE_PATTERN), 1), fold)
    change_notes = F.filter(notes, lambda note: note.startswith(CHANGE_PREFIX))
    line_lists = transform(
        change_notes, lambda note: split(substr(note, lit(len(CHANGE_PREFIX) + 1)), ",")
    )
    return array_remove(array_distinct(transform(flatten(line_lists), squeeze)), "")
