"""Turning landed feed lines into lake records.

The per-line parsers are column expressions over a DataFrame of lines, so a
feed of any size is parsed in parallel inside whole-stage code generation:

* Adblock feeds: the host token of the leftmost ``||host^`` rule.
* Hosts feeds: blank and comment lines are dropped, then the first two
  whitespace-separated tokens are kept (aliases and inline comments after the
  second token are lost; a '#' inside a token is kept).
* Tokens are assigned to the target table's fields by position. When the
  token count differs from the field count one '' is prepended, and surplus
  tokens are dropped. So a bare host in an ads feed gets ``ip = ''``, and a
  two-token hosts line sent to the one-field malware table becomes ``url = ''``.
* Nothing is normalised: no case folding, trimming or host validation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blocklake import schemas
from blocklake.functions import text
from blocklake.sources import landing
from blocklake.sources.inputs import FeedInputs

RECORD_COLUMNS = ["run_ts", "fetch_id", "line_no", "source_id", "table_name", "ip", "url", "valid"]


def _is_adblock(fmt: Column) -> Column:
    return fmt == F.lit(text.ADBLOCK)


def with_tokens(lines: DataFrame) -> DataFrame:
    """Add ``tok1``, ``tok2`` and ``kept`` to lines that carry a ``format``.

    Adblock lines give one token (the rule's host); hosts lines give up to two.
    ``kept`` is false for lines that yield no record.
    """
    adblock = _is_adblock(F.col("format"))
    found = F.struct(
        F.when(adblock, text.adblock_match(F.col("line"))).otherwise(text.hosts_match(F.col("line"), 1)).alias("tok1"),
        F.when(adblock, F.lit("")).otherwise(text.hosts_match(F.col("line"), 2)).alias("tok2"),
    )
    # One row out for each row in. Filters on the tokens stay behind the explode,
    # where a plain column would have them search the line again for every mention.
    matched = lines.select("*", F.inline(F.array(found)))
    tokens = matched.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in ("tok1", "tok2")})
    return tokens.withColumn(
        "kept", F.when(adblock, F.col("tok1").isNotNull()).otherwise(text.is_hosts_content(F.col("tok1")))
    )


def align_columns(table_name: Column, tok1: Column, tok2: Column) -> tuple[Column, Column]:
    """(ip, url) of a record from its tokens, by the positional rule.

    Ads (ip, url): two tokens fill both fields; one token gives ip '' and url
    the token. Malware (url): one token is the url; two tokens give url ''
    (the padded first field). ip is NULL for malware.
    """
    ads = table_name == F.lit(schemas.ADS)
    malware = table_name == F.lit(schemas.MALWARE)
    one = tok2.isNull()
    ip = F.when(ads, F.when(one, F.lit("")).otherwise(tok1))
    url = F.when(ads, F.coalesce(tok2, tok1)).when(malware, F.when(one, tok1).otherwise(F.lit("")))
    return ip, url


def length_ok(ip: Column, url: Column) -> Column:
    """True when both values fit the lake columns (NULL fits)."""
    limits = schemas.max_lengths(schemas.ADS_RECORD)
    return F.coalesce(F.length(ip) <= limits["ip"], F.lit(True)) & F.coalesce(
        F.length(url) <= limits["url"], F.lit(True)
    )


def parse_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse lines (with run_ts, fetch_id, line_no, source_id, table_name,
    format, line) into records; lines yielding no record are dropped.
    Columns named in ``keep`` are carried along."""
    tokens = with_tokens(lines).where("kept")
    ip, url = align_columns(F.col("table_name"), F.col("tok1"), F.col("tok2"))
    return tokens.select(
        "run_ts",
        "fetch_id",
        "line_no",
        "source_id",
        "table_name",
        ip.alias("ip"),
        url.alias("url"),
        *keep,
    ).withColumn("valid", length_ok(F.col("ip"), F.col("url")))


def parse_feed_lines(
    inputs: FeedInputs,
    dedup: bool = True,
    fetches: DataFrame | None = None,
    keep: Sequence[str] = (),
    checked: bool = False,
) -> DataFrame:
    """All landed feed lines as records of their target table.

    One row per parsed line (repeats across lines and feeds kept): run_ts,
    fetch_id, line_no, source_id, table_name, ip (NULL for malware), url and
    valid (false when ip exceeds 20 or url 255 characters).

    With ``dedup`` a line landed twice counts once. Callers that only need
    distinct records pass ``dedup=False`` and save that shuffle, since a
    repeated landing yields identical records.
    """
    raw = landing.raw_landed_lines(inputs, fetches, checked)
    records = parse_lines(raw, keep).select(*RECORD_COLUMNS, *keep)
    return records.dropDuplicates(["fetch_id", "line_no"]) if dedup else records


def valid_records(
    inputs: FeedInputs,
    dedup: bool = False,
    fetches: DataFrame | None = None,
    keep: Sequence[str] = (),
    checked: bool = False,
) -> DataFrame:
    """Records that pass validation, the only ones that may enter a lake."""
    declared = F.col("table_name").isin(*schemas.RECORD_TYPES)
    records = parse_feed_lines(inputs, dedup=dedup, fetches=fetches, keep=keep, checked=checked)
    return records.where(F.col("valid") & declared)


def _landed(inputs: FeedInputs, fmt: str) -> DataFrame:
    lines = landing.raw_landed_lines(inputs).where(F.col("format") == F.lit(fmt))
    return lines.dropDuplicates(["fetch_id", "line_no"])


def adblock_tokens(inputs: FeedInputs) -> DataFrame:
    """Lines of Adblock feeds that hold a rule: fetch_id, line_no, token."""
    lines = _landed(inputs, text.ADBLOCK)
    return lines.select("fetch_id", "line_no", text.adblock_token(F.col("line")).alias("token")).where(
        F.col("token").isNotNull()
    )


def content_lines(inputs: FeedInputs) -> DataFrame:
    """Hosts-feed lines that carry content (not blank, not a comment):
    fetch_id, line_no, line unchanged."""
    lines = _landed(inputs, text.HOSTS)
    return lines.where(text.is_hosts_content(text.hosts_token(F.col("line"), 1))).select(
        "fetch_id", "line_no", "line"
    )


def hosts_tokens(inputs: FeedInputs) -> DataFrame:
    """First two tokens of each content line: fetch_id, line_no, n_tokens, tok1, tok2."""
    lines = content_lines(inputs)
    tok1 = text.hosts_token(F.col("line"), 1)
    tok2 = text.hosts_token(F.col("line"), 2)
    return lines.select(
        "fetch_id",
        "line_no",
        F.when(tok2.isNull(), F.lit(1)).otherwise(F.lit(2)).alias("n_tokens"),
        tok1.alias("tok1"),
        tok2.alias("tok2"),
    )


def aligned_fields(inputs: FeedInputs) -> DataFrame:
    """Tokens assigned to fields: fetch_id, line_no, table_name, ip, url."""
    return parse_feed_lines(inputs).select("fetch_id", "line_no", "table_name", "ip", "url")


def renamed_records(inputs: FeedInputs) -> DataFrame:
    """Valid records projected in declared field order under their output names.

    The shipped record types rename nothing, so the names stay ip and url; a
    record type whose field metadata carries ``renamed`` is written under it.
    """
    fields = schemas.ADS_RECORD.fields
    projected = [F.col(f.name).alias(schemas.output_name(f)) for f in fields]
    return parse_feed_lines(inputs).where("valid").select("fetch_id", "line_no", "table_name", *projected)
