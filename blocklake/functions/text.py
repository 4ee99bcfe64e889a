"""Text patterns and column expressions for feed lines.

All parsing stays in JVM regular expressions so it runs inside whole-stage
code generation; no Python touches a line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate tokens on a hosts line: tab through carriage
# return, U+001C to U+0020, U+0085 (next line) and every Unicode space
# separator (so the no-break space U+00A0 separates too). A byte-order mark is
# not whitespace. Written as the body of a Java regex character class.
WHITESPACE_CLASS = "\\t-\\r\\x1c-\\x20\\x85\\p{Zs}"

# First two whitespace-separated tokens of a hosts line (group 2 may be absent).
HOSTS_TOKENS = f"^[{WHITESPACE_CLASS}]*([^{WHITESPACE_CLASS}]+)(?:[{WHITESPACE_CLASS}]+([^{WHITESPACE_CLASS}]+))?"

# An Adblock network rule: '||', one or more characters other than '|' and
# '^', then '^'. The leftmost match anywhere in the line is used.
ADBLOCK_RULE = "\\|\\|([^|^]+)\\^"

# The rest of the line after the leftmost Adblock rule's '^' (DOTALL, so a
# carriage return or other line separator inside the line is kept).
ADBLOCK_TAIL = "(?s)\\|\\|[^|^]+\\^(.*)"

# A line that looks like an Adblock network rule: '||' followed later by '^'.
ADBLOCK_LIKE = "(?s)\\|\\|.*\\^"

ADBLOCK = "adblock"
HOSTS = "hosts"


def feed_format(declared_format: Column, url: Column) -> Column:
    """'adblock' or 'hosts' for a feed.

    A declared format wins. Otherwise a url ending in '.txt' exactly (case
    sensitive, nothing after it) is Adblock and anything else is hosts, so
    'ADBLOCK.TXT' and '.txt?v=3' are hosts while 'hosts.txt' is Adblock.
    """
    return F.when(declared_format.isNotNull(), declared_format).when(url.endswith(".txt"), F.lit(ADBLOCK)).otherwise(
        F.lit(HOSTS)
    )


def adblock_token(line: Column) -> Column:
    """Host token of the leftmost Adblock rule in the line, NULL when none.

    Nothing else is checked: allow rules ('@@||h^') and rules inside '!'
    comments keep their token, wildcards and paths are kept, '$' options after
    '^' and any second rule on the line are ignored. Case is kept.
    """
    return F.nullif(adblock_match(line), F.lit(""))


def adblock_match(line: Column) -> Column:
    """:func:`adblock_token` with '' for none."""
    return F.regexp_extract(line, ADBLOCK_RULE, 1)


def adblock_option(line: Column) -> Column:
    """Option text after the leftmost rule's '^': trailing whitespace removed,
    '' unless it starts with '$'."""
    tail = F.regexp_replace(F.regexp_extract(line, ADBLOCK_TAIL, 1), f"[{WHITESPACE_CLASS}]+\\z", "")
    return F.when(tail.startswith("$"), tail).otherwise(F.lit(""))


def hosts_token(line: Column, n: int) -> Column:
    """The n-th (1 or 2) whitespace-separated token of a hosts line, NULL when
    the line has fewer tokens."""
    return F.nullif(hosts_match(line, n), F.lit(""))


def hosts_match(line: Column, n: int) -> Column:
    """:func:`hosts_token` with '' for none."""
    return F.regexp_extract(line, HOSTS_TOKENS, n)


def is_hosts_content(first_token: Column) -> Column:
    """A hosts line carries content when it has a token that does not start a
    comment ('#' as first non-whitespace character)."""
    return first_token.isNotNull() & ~first_token.startswith("#")
