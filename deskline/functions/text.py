"""Column expressions for ticket and issue text.

Every helper here takes and returns a ``Column`` built only from Spark SQL
built-in functions, so the expressions stay inside whole-stage code
generation and run on the executors.  Regular expressions are Java regular
expressions; ``\\z`` is used for "end of text" because ``$`` in Java also
matches before a final line break.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations of the ticket time layout, in calendar order.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Ticket time layout `Mon Jan 01 09:05:00 2024`: weekday, month, day (zero- or
# space-padded), clock, year, separated by exactly one space.
TICKET_TIME_RE = (
    r"^[A-Za-z]{3} (" + "|".join(MONTHS) + r") ( [1-9]|[0-9]{2}) "
    r"([0-9]{2}):([0-9]{2}):([0-9]{2}) ([0-9]{4})\z"
)
TICKET_TIME_FORMAT = "EEE MMM dd HH:mm:ss yyyy"
HISTORY_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Ticket ids arrive as `ticket/<digits>`.
TICKET_ID_RE = r"^ticket/[0-9]+\z"

# One leading reply or forward prefix and at most one space after it.
SUBJECT_PREFIX_RE = r"^(?i)(re|fwd?): ?"

# Characters that survive into search terms; every other character is a space.
TERM_CHARS_RE = r"[^0-9A-Za-z. -]"
TOKEN_RE = r"[a-z0-9]+"

# Marker that ties a text to a ticket: the first `Ticket ID: ` followed by a
# non-empty rest of line and a line break.
MARKER_RE = r"Ticket ID: ([^\n]+)\n"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_quote(text: str) -> str:
    """Escape ``text`` for literal use inside a Java regular expression."""
    return re.sub(r"([\\^$.|?*+()\[\]{}])", r"\\\1", text)


def ticket_number(id_text: Column | str) -> Column:
    """The number of a `ticket/<digits>` id, null for any other text."""
    c = col(id_text)
    return F.when(c.rlike(TICKET_ID_RE), F.substring(c, 8, 1 << 30).try_cast("bigint"))


def parse_ticket_time(text: Column | str) -> Column:
    """Parse `Mon Jan 01 09:05:00 2024` (weekday ignored, day zero- or
    space-padded) as a UTC timestamp; anything else gives null.

    The layout is checked by one regular expression; the weekday is then
    dropped and a space-padded day closed up before parsing, since a
    weekday pattern cannot be parsed and a padded day does not fit ``d``.
    """
    c = col(text)
    rest = F.replace(F.substring(c, 5, 1 << 30), F.lit("  "), F.lit(" "))
    return F.when(c.rlike(TICKET_TIME_RE), F.try_to_timestamp(rest, F.lit("MMM d HH:mm:ss yyyy")))


def format_ticket_time(ts: Column | str) -> Column:
    """Print a timestamp in the ticket layout with a zero-padded day."""
    return F.date_format(col(ts), TICKET_TIME_FORMAT)


def format_history_time(ts: Column | str) -> Column:
    """Print a timestamp in the history layout `2024-01-01 09:05:00`."""
    return F.date_format(col(ts), HISTORY_TIME_FORMAT)


def strip_subject_prefix(subject: Column | str) -> Column:
    """Remove one leading `re:`, `fw:` or `fwd:` (any case) and at most one space."""
    return F.regexp_replace(col(subject), SUBJECT_PREFIX_RE, "")


def issue_summary(title: Column | str, ticket_id: Column | str) -> Column:
    """The title, or `Ticket ID: <id>` when the title is empty."""
    t = col(title)
    return F.when(t == "", F.concat(F.lit("Ticket ID: "), col(ticket_id).cast("string"))).otherwise(t)


def search_terms(title: Column | str) -> Column:
    """Reduce a title to its search words.

    1. every character outside ``[0-9A-Za-z. -]`` becomes a space;
    2. words longer than three characters are kept, joined by single spaces;
    3. every ``--`` is deleted;
    4. every `` -`` becomes a space.
    """
    spaced = F.regexp_replace(col(title), TERM_CHARS_RE, " ")
    words = F.filter(F.split(spaced, " "), lambda w: F.length(w) > 3)
    joined = F.array_join(words, " ")
    return F.replace(F.replace(joined, F.lit("--"), F.lit("")), F.lit(" -"), F.lit(" "))


def tokens(text: Column | str) -> Column:
    """Lower-cased maximal runs of ``[a-z0-9]``, in order of appearance."""
    return F.regexp_extract_all(F.lower(col(text)), F.lit(TOKEN_RE), 0)


def token_set(text: Column | str) -> Column:
    """Distinct tokens of a text, sorted in code point order."""
    return F.array_sort(F.array_distinct(tokens(text)))


def term_key(terms: Column | str) -> Column:
    """Sorted distinct tokens of search terms joined by single spaces."""
    return F.array_join(token_set(terms), " ")


def subject_term_key(subject: Column | str) -> Column:
    """term_key straight from a raw subject line."""
    return term_key(search_terms(strip_subject_prefix(subject)))


def first_line_value(text: Column | str, label: str) -> Column:
    """Value after the first `label` that is followed by a non-empty rest of
    line and a line break, with one trailing carriage return removed; null
    when there is no such place."""
    pattern = java_quote(label) + r"([^\n]+)\n"
    c = col(text)
    raw = F.regexp_extract(c, pattern, 1)  # empty only when there is no such place
    return F.when(raw != "", F.regexp_replace(raw, r"\r\z", ""))


def digits_or_null(text: Column | str) -> Column:
    c = col(text)
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("bigint"))


def marker_ticket(text: Column | str) -> Column:
    """Ticket number of a text's first `Ticket ID: <digits>` marker line, or null."""
    return digits_or_null(first_line_value(text, "Ticket ID: "))


def reference_lines(text: Column | str) -> Column:
    """Every `<digits>` of a whole line `Ticket ID: <digits>` (one trailing
    carriage return ignored), as text."""
    return F.regexp_extract_all(
        F.coalesce(col(text), F.lit("")),
        F.lit(r"(?:^|\n)Ticket ID: ([0-9]+)\r?(?=\n|\z)"), 1)


def local_part(address: Column | str) -> Column:
    """Text before the first `@`; the whole text when it has none."""
    return F.substring_index(col(address), "@", 1)


def first_requester(requestors: Column | str) -> Column:
    """Login of the first requester address: up to the first comma, spaces
    trimmed, cut before the first `@`; null for null or empty input."""
    first = F.trim(F.substring_index(col(requestors), ",", 1))
    login = local_part(first)
    return F.when(login != "", login)


def display_name(login: Column | str) -> Column:
    """Dots become spaces, digits go, each space-separated word is capitalized."""
    return F.initcap(F.regexp_replace(F.replace(col(login), F.lit("."), F.lit(" ")), "[0-9]", ""))


def header_address(body: Column | str, domain: str) -> Column:
    """First `From: ` line address in ``domain``: the shortest text ending in
    `@<domain>` followed by an optional carriage return and a line break."""
    pattern = r"From: ([^\n]*?@" + java_quote(domain) + r")\r?\n"
    c = col(body)
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, 1))


def notified_addresses(body: Column | str, domain: str) -> Column:
    """Every `KB Notified: ` address in ``domain`` of a text, as an array."""
    pattern = r"KB Notified: ([^\n]*?@" + java_quote(domain) + ")"
    return F.regexp_extract_all(F.coalesce(col(body), F.lit("")), F.lit(pattern), 1)


def cap_length(text: Column | str, limit: int = 32000) -> Column:
    """Text over ``limit`` characters becomes its first ``limit - 3`` and `...`."""
    c = col(text)
    return F.when(F.length(c) > limit, F.concat(F.substring(c, 1, limit - 3), F.lit("..."))).otherwise(c)


def form_encode(text: Column | str) -> Column:
    """Form encoding of UTF-8 bytes: letters, digits and `-._` kept, space as
    `+`, every other byte as upper-case `%XX`."""
    return F.replace(F.url_encode(col(text)), F.lit("*"), F.lit("%2A"))
