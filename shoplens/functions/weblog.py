"""Fields of combined-format web server access-log lines.

A line looks like::

    ip ident user [dd/Mon/yyyy:HH:mm:ss +zzzz] "METHOD path protocol" status bytes "referrer" "agent"

All fields are cut out with ``regexp_extract``, which runs in the JVM, so a
whole log is parsed without Python. A line that does not match gives ``''``
in every field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.functions._cols import as_col

# Combined log format, anchored at the start only. Groups:
# 1 ip, 2 ident, 3 user, 4 time, 5 method, 6 path, 7 protocol, 8 status,
# 9 bytes, 10 referrer, 11 agent.
ACCESS_LOG_PATTERN = (
    r'^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\S+) "(\S+)" "([^"]*)'
)

LOG_GROUPS = {
    "ip": 1,
    "ident": 2,
    "user": 3,
    "date": 4,
    "method": 5,
    "request": 6,
    "protocol": 7,
    "status": 8,
    "bytes": 9,
    "referrer": 10,
    "agent": 11,
}

# The first parenthesised platform part of a user agent and what follows it:
# 1 machine (up to the first ';'), 2 operating system (rest of the
# parenthesis), 3 browser (up to the next ')' or the end of the line).
USER_AGENT_PATTERN = r"\(([^;]+); ([^)]+)\) ([^ ]+[^)]+)"

USER_AGENT_GROUPS = {"Machine_name": 1, "Operating_system": 2, "Browser": 3}

# Time of a log line, e.g. "05/Jan/2024:09:30:00 +0000".
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def log_field(line: Column | str, name: str) -> Column:
    """One named field of an access-log line; ``''`` when the line does not match."""
    return F.regexp_extract(as_col(line), ACCESS_LOG_PATTERN, LOG_GROUPS[name])


def log_fields(line: Column | str, *names: str) -> list[Column]:
    """Several named fields, each aliased by its name."""
    return [log_field(line, n).alias(n) for n in names]


# Joins the eleven groups in one replacement. Groups 1-3 and 5-10 hold no
# whitespace, and in group 4 a whitespace character is followed by a sign, so
# this newline-NUL pair cannot occur inside groups 1-10; group 11 comes last,
# and splitting into at most eleven parts keeps it whole.
_GROUP_SEPARATOR = "\n\u0000"
_ALL_GROUPS = _GROUP_SEPARATOR.join(f"${i}" for i in range(1, 12))


def log_parts(line: Column | str) -> Column:
    """All eleven fields of a log line as an array from a single regex pass; NULL if it does not match.

    Equivalent to eleven ``log_field`` calls (the pattern is extended with a
    match-all tail, which leaves its groups unchanged), but the line is
    matched twice instead of eleven times.
    """
    c = as_col(line)
    joined = F.regexp_replace(c, ACCESS_LOG_PATTERN + r"(?s:.*)", _ALL_GROUPS)
    return F.when(c.rlike(ACCESS_LOG_PATTERN), F.split(joined, _GROUP_SEPARATOR, 11))


def part(parts: Column | str, name: str) -> Column:
    """One named field from ``log_parts``."""
    return as_col(parts)[LOG_GROUPS[name] - 1]


def is_log_line(line: Column | str) -> Column:
    """True when the line matches the access-log grammar."""
    return as_col(line).rlike(ACCESS_LOG_PATTERN)


def user_agent_field(line: Column | str, name: str) -> Column:
    """One user-agent fragment searched anywhere in the line; ``''`` when absent."""
    return F.regexp_extract(as_col(line), USER_AGENT_PATTERN, USER_AGENT_GROUPS[name])


def log_time_utc(time_text: Column | str) -> Column:
    """Log time text with its offset converted to a UTC ``timestamp_ntz``.

    The text is read as an instant (its offset applied), turned into epoch
    seconds and added to the epoch as a time-zone-free timestamp, so the
    result does not depend on the session time zone. NULL when it does not
    parse.
    """
    seconds = F.unix_seconds(F.try_to_timestamp(as_col(time_text), F.lit(LOG_TIME_FORMAT)))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", seconds, epoch)


def referrer_site(referrer: Column | str) -> Column:
    """The referrer text before its third ``/``: ``scheme://host[:port]``.

    Referrers with fewer slashes, such as ``-``, are returned whole, so
    scheme, case, port and ``www.`` all tell sites apart.
    """
    return F.substring_index(as_col(referrer), "/", 3)


def referrer_host(referrer: Column | str) -> Column:
    """The lower-cased host of a referrer URL without a leading ``www.``.

    The host runs from ``://`` to the next ``/``, ``:``, ``?`` or the end.
    Referrers without ``://`` give NULL.
    """
    r = as_col(referrer)
    host = F.lower(F.regexp_extract(r, r"://([^/:?]*)", 1))
    host = F.regexp_replace(host, r"^www\.", "")
    return F.when(r.contains("://"), host)


def strip_query(path: Column | str) -> Column:
    """A request path without its query part (from the first ``?``)."""
    return F.substring_index(as_col(path), "?", 1)


def bytes_sent(bytes_text: Column | str) -> Column:
    """The bytes field as a bigint; NULL for ``-``."""
    return F.when(as_col(bytes_text) != "-", as_col(bytes_text).try_cast("bigint"))
