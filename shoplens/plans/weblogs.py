"""Reports over the web server's access log.

The log is one text line per request. Fields are cut out with built-in
regular expressions (``shoplens.functions.weblog``), only the fields a report
uses, so parsing runs in the JVM inside generated code.

Two readings of a line are used:

* *parsed*: the line matched against the log grammar; a line that does not
  match keeps ``''`` in every field (it is still counted by reports that
  count all lines);
* *good*: the line matches and its time parses; only these become typed
  hits (``curate_hits``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.instants import truncate_to_hour
from shoplens.functions.weblog import (
    ACCESS_LOG_PATTERN,
    USER_AGENT_PATTERN,
    bytes_sent,
    is_log_line,
    log_field,
    log_fields,
    log_parts,
    log_time_utc,
    part,
    referrer_host,
    referrer_site,
    strip_query,
    user_agent_field,
)
from shoplens.operators.asof import last_known
from shoplens.operators.graph import pagerank
from shoplens.operators.ranking import top_counts_with_total
from shoplens.operators.rows import select_where
from shoplens.operators.sessions import local_sessions, stitch_pieces
from shoplens.operators.windows import top_n
from shoplens.sources.storage import checkpointed, run_folder
from shoplens.sources.tables import WEB_LOG_LINES, read_table

SESSION_GAP_SECONDS = 30 * 60

HIT_COLUMNS = (
    "ip",
    "ident",
    "user",
    "ts",
    "method",
    "path",
    "protocol",
    "status",
    "bytes",
    "referrer",
    "agent",
    "day",
)

# DuckDB forms of the log fields, used by the statements below.
_PATTERN_DUCKDB = ACCESS_LOG_PATTERN.replace("'", "''")


_GROUP_NAMES_DUCKDB = ", ".join(f"'g{i}'" for i in range(1, 12))


def _field_duckdb(group: int) -> str:
    return f"regexp_extract(value, '{_PATTERN_DUCKDB}', [{_GROUP_NAMES_DUCKDB}])['g{group}']"


_TIME_DUCKDB = (
    f"CASE WHEN regexp_matches({_field_duckdb(4)}, '^[0-9]{{2}}/[A-Za-z]{{3}}/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [+-][0-9]{{4}}$') "
    f"THEN timezone('UTC', try_strptime({_field_duckdb(4)}, '%d/%b/%Y:%H:%M:%S %z')) END"
)
GOOD_HITS_DUCKDB = f"""
  SELECT {_field_duckdb(1)} AS ip, {_field_duckdb(2)} AS ident, {_field_duckdb(3)} AS "user",
         CAST({_TIME_DUCKDB} AS TIMESTAMP) AS ts, {_field_duckdb(5)} AS method, {_field_duckdb(6)} AS path,
         {_field_duckdb(7)} AS protocol, CAST({_field_duckdb(8)} AS INTEGER) AS status,
         CASE WHEN {_field_duckdb(9)} <> '-' THEN TRY_CAST({_field_duckdb(9)} AS BIGINT) END AS bytes,
         CASE WHEN {_field_duckdb(10)} <> '-' THEN {_field_duckdb(10)} END AS referrer,
         {_field_duckdb(10)} AS referrer_text,
         {_field_duckdb(11)} AS agent
  FROM web_log_lines
  WHERE regexp_matches(value, '{_PATTERN_DUCKDB}') AND {_TIME_DUCKDB} IS NOT NULL
"""
_SITE_DUCKDB = "array_to_string(string_split(r, '/')[1:3], '/')"


def read_log(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """The raw log table, one ``value`` per line.

    ``partitions`` deals the lines out before they are parsed, which helps
    when the table is stored in fewer pieces than there are cores.
    """
    log = read_table(spark, data_dir, WEB_LOG_LINES)
    return log.repartition(partitions) if partitions else log


# --- parsing ---------------------------------------------------------------------


DEFAULT_LOG_FIELDS = ("ip", "date", "request", "referrer")


def parse_access_log(
    lines: DataFrame, fields: tuple[str, ...] = DEFAULT_LOG_FIELDS, with_valid: bool = False
) -> DataFrame:
    """Named fields of every line: by default client address, time text, requested path and referrer.

    Any of ``ip, ident, user, date, method, request, protocol, status, bytes,
    referrer, agent`` may be asked for; ``with_valid`` adds ``is_valid``,
    true when the line matches the grammar. Unmatched lines keep ``''``.
    """
    cols = log_fields("value", *fields)
    if with_valid:
        cols.append(is_log_line("value").alias("is_valid"))
    return lines.select(*cols)


def access_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each log line into ip, time text, request path and referrer ('' when unparsed)."""
    return parse_access_log(read_log(spark, data_dir))


ACCESS_LOG_PARSE_SQL = f"""
SELECT {_field_duckdb(1)} AS ip, {_field_duckdb(4)} AS date, {_field_duckdb(6)} AS request,
       {_field_duckdb(10)} AS referrer
FROM web_log_lines
"""


def curate_hits(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into typed hits and rejected lines.

    A line is a hit when it matches the log grammar and its time parses; the
    time is converted to UTC. Returns ``(hits, rejects)``; rejects keep the
    line unchanged in ``value``. All fields come from one regex pass, and
    rows are routed with ``select_where`` so the parse is not repeated.
    """
    parsed = lines.select("value", log_parts("value").alias("parts"))
    typed = parsed.withColumn("ts", log_time_utc(part("parts", "date")))
    good = F.col("parts").isNotNull() & F.col("ts").isNotNull()
    referrer = part("parts", "referrer")
    hits = select_where(
        typed,
        good,
        part("parts", "ip").alias("ip"),
        part("parts", "ident").alias("ident"),
        part("parts", "user").alias("user"),
        F.col("ts").alias("ts"),
        part("parts", "method").alias("method"),
        part("parts", "request").alias("path"),
        part("parts", "protocol").alias("protocol"),
        part("parts", "status").cast("int").alias("status"),
        bytes_sent(part("parts", "bytes")).alias("bytes"),
        F.when(referrer != "-", referrer).alias("referrer"),
        part("parts", "agent").alias("agent"),
        F.to_date("ts").alias("day"),
    )
    rejects = select_where(typed, ~good, F.col("value").alias("value"))
    return hits, rejects


def good_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed hits of the log (lines that parse, with UTC times)."""
    return curate_hits(read_log(spark, data_dir))[0]


def write_hits(hits: DataFrame, path: str) -> None:
    """Save hits as Parquet partitioned by day, replacing only the days being written.

    Dynamic partition overwrite makes a rerun over the same lines replace
    those days instead of adding duplicates, and leaves other days alone.
    """
    (
        hits.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )


def access_log_curate(
    spark: SparkSession,
    data_dir: str,
    hits_path: str | None = None,
    rejects_path: str | None = None,
) -> DataFrame:
    """Curate the raw log into a day-partitioned hit table plus a reject table; return the hits.

    Without paths, both tables go to a new folder under the session's
    shared folder.
    """
    base = run_folder(spark, "access_log_curate")
    hits_path = hits_path or f"{base}/hits"
    rejects_path = rejects_path or f"{base}/rejects"
    hits, rejects = curate_hits(read_log(spark, data_dir))
    # One group of files per day, not one per task and day.
    hits = hits.hint("rebalance", "day")
    write_hits(hits, hits_path)
    rejects.write.mode("overwrite").parquet(rejects_path)
    return spark.read.schema(hits.schema).parquet(hits_path).select(*HIT_COLUMNS)


ACCESS_LOG_CURATE_SQL = f"""
SELECT ip, ident, "user", ts, method, path, protocol, status, bytes, referrer, agent, CAST(ts AS DATE) AS day
FROM ({GOOD_HITS_DUCKDB})
"""


# --- counts per referrer, site, host and platform ---------------------------------------


def referrer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per full referrer text, '-' (direct) and '' (unparsed) included."""
    log = read_log(spark, data_dir)
    return log.groupBy(log_field("value", "referrer").alias("referrer")).agg(F.count(F.lit(1)).alias("count"))


REFERRER_COUNTS_SQL = f"""
SELECT {_field_duckdb(10)} AS referrer, CAST(count(*) AS BIGINT) AS count FROM web_log_lines GROUP BY 1
"""


def site_counts_of(referrers: DataFrame) -> DataFrame:
    """Lines per referring site (text before the referrer's third '/'); column ``referrer`` holds the site."""
    return referrers.groupBy(referrer_site("referrer").alias("referrer")).agg(F.count(F.lit(1)).alias("count"))


def referrer_site_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per referring site, with '-' and '' kept as sites."""
    log = read_log(spark, data_dir)
    return site_counts_of(log.select(log_field("value", "referrer").alias("referrer")))


REFERRER_SITE_COUNTS_SQL = f"""
SELECT {_SITE_DUCKDB} AS referrer, CAST(count(*) AS BIGINT) AS count
FROM (SELECT {_field_duckdb(10)} AS r FROM web_log_lines) GROUP BY 1
"""


def referred_site_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per referring site without direct traffic ('-'); unparsed lines stay as site ''."""
    log = read_log(spark, data_dir)
    referrers = log.select(log_field("value", "referrer").alias("referrer"))
    return site_counts_of(referrers.where(F.trim("referrer") != "-"))


REFERRED_SITE_COUNTS_SQL = f"""
SELECT {_SITE_DUCKDB} AS referrer, CAST(count(*) AS BIGINT) AS count
FROM (SELECT {_field_duckdb(10)} AS r FROM web_log_lines) WHERE trim(r) <> '-' GROUP BY 1
"""


def referrer_host_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per referring host: lower-cased, port and leading 'www.' removed; NULL when none."""
    log = read_log(spark, data_dir)
    host = referrer_host(log_field("value", "referrer"))
    return log.groupBy(host.alias("host")).agg(F.count(F.lit(1)).alias("hits"))


REFERRER_HOST_COUNTS_SQL = f"""
SELECT CASE WHEN contains(r, '://') THEN regexp_replace(lower(regexp_extract(r, '://([^/:?]*)', 1)), '^www[.]', '') END AS host,
       CAST(count(*) AS BIGINT) AS hits
FROM (SELECT {_field_duckdb(10)} AS r FROM web_log_lines) GROUP BY 1
"""


def parse_user_agent(lines: DataFrame) -> DataFrame:
    """Machine, operating system and browser fragments of each line's user agent."""
    return lines.select(
        *[user_agent_field("value", name).alias(name) for name in ("Machine_name", "Operating_system", "Browser")]
    )


def user_agent_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The platform fragments of every line ('' when the agent has no such part)."""
    return parse_user_agent(read_log(spark, data_dir))


_UA_PATTERN_DUCKDB = USER_AGENT_PATTERN.replace("'", "''")
USER_AGENT_PARSE_SQL = f"""
SELECT regexp_extract(value, '{_UA_PATTERN_DUCKDB}', 1) AS Machine_name,
       regexp_extract(value, '{_UA_PATTERN_DUCKDB}', 2) AS Operating_system,
       regexp_extract(value, '{_UA_PATTERN_DUCKDB}', 3) AS Browser
FROM web_log_lines
"""


def platform_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per machine fragment of the user agent, '' included."""
    log = read_log(spark, data_dir)
    return log.groupBy(user_agent_field("value", "Machine_name").alias("Machine_name")).agg(
        F.count(F.lit(1)).alias("count")
    )


PLATFORM_COUNTS_SQL = f"""
SELECT regexp_extract(value, '{_UA_PATTERN_DUCKDB}', 1) AS Machine_name, CAST(count(*) AS BIGINT) AS count
FROM web_log_lines GROUP BY 1
"""


# --- reports over good hits --------------------------------------------------------


def status_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits and bytes per HTTP status; '-' bytes count as nothing."""
    hits = good_hits(spark, data_dir)
    return hits.groupBy("status").agg(
        F.count(F.lit(1)).alias("hits"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
    )


STATUS_CODE_COUNTS_SQL = f"""
SELECT status, CAST(count(*) AS BIGINT) AS hits, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes
FROM ({GOOD_HITS_DUCKDB}) GROUP BY status
"""


def hourly_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits and distinct client addresses per UTC hour."""
    hits = good_hits(spark, data_dir)
    return hits.groupBy(truncate_to_hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("ip").alias("distinct_ips")
    )


HOURLY_HITS_SQL = f"""
SELECT date_trunc('hour', ts) AS hour, CAST(count(*) AS BIGINT) AS hits,
       CAST(count(DISTINCT ip) AS BIGINT) AS distinct_ips
FROM ({GOOD_HITS_DUCKDB}) GROUP BY 1
"""


def bytes_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits and bytes per referring site, direct traffic ('-') included."""
    hits = good_hits(spark, data_dir)
    site = referrer_site(F.coalesce("referrer", F.lit("-")))
    return hits.groupBy(site.alias("site")).agg(
        F.count(F.lit(1)).alias("hits"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
    )


BYTES_BY_SITE_SQL = f"""
SELECT {_SITE_DUCKDB} AS site, CAST(count(*) AS BIGINT) AS hits, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes
FROM (SELECT referrer_text AS r, bytes FROM ({GOOD_HITS_DUCKDB})) GROUP BY 1
"""


def top_request_paths(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most requested paths (query removed) among parsed lines."""
    log = read_log(spark, data_dir)
    paths = select_where(log, is_log_line("value"), strip_query(log_field("value", "request")).alias("path"))
    counted = paths.groupBy("path").agg(F.count(F.lit(1)).alias("hits"))
    ranked = top_n(counted, [F.col("hits").desc(), F.col("path").asc()], n)
    return ranked.select(F.col("rank").cast("int"), "path", "hits")


TOP_REQUEST_PATHS_SQL = f"""
WITH p AS (SELECT split_part({_field_duckdb(6)}, '?', 1) AS path FROM web_log_lines
           WHERE regexp_matches(value, '{_PATTERN_DUCKDB}')),
c AS (SELECT path, CAST(count(*) AS BIGINT) AS hits FROM p GROUP BY path)
SELECT CAST(row_number() OVER (ORDER BY hits DESC, path) AS INTEGER) AS rank, path, hits
FROM c ORDER BY hits DESC, path LIMIT 10
"""


def top_client_ips(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` busiest client addresses with their share of all parsed lines."""
    log = read_log(spark, data_dir)
    ip = log_field("value", "ip")
    ips = select_where(log, ip != "", ip.alias("ip"))
    top = top_counts_with_total(ips, "ip", n, count_name="hits")
    return top.select(
        F.col("rank").cast("int"), "ip", "hits", (F.col("hits") / F.col("total")).cast("double").alias("share")
    )


TOP_CLIENT_IPS_SQL = f"""
WITH p AS (SELECT {_field_duckdb(1)} AS ip FROM web_log_lines),
q AS (SELECT ip FROM p WHERE ip <> ''),
c AS (SELECT ip, count(*) AS hits FROM q GROUP BY ip),
t AS (SELECT count(*) AS total FROM q)
SELECT CAST(row_number() OVER (ORDER BY hits DESC, ip) AS INTEGER) AS rank, ip, CAST(hits AS BIGINT) AS hits,
       CAST(hits AS DOUBLE) / total AS share
FROM c, t ORDER BY hits DESC, ip LIMIT 20
"""


def approx_distinct_ips_per_site(spark: SparkSession, data_dir: str, lg_k: int = 12) -> DataFrame:
    """Estimated distinct client addresses per referring site, from mergeable HLL sketches.

    Each task keeps one fixed-size sketch per site; small counts are exact
    (the sketch lists its entries until it fills).
    """
    log = read_log(spark, data_dir)
    parsed = log.select(
        referrer_site(log_field("value", "referrer")).alias("referrer"), log_field("value", "ip").alias("ip")
    )
    # The sketch skips empty strings, so every address gets a fixed prefix
    # (one-to-one), which lets the '' address of unparsed lines count too.
    tagged = F.concat(F.lit("ip:"), F.col("ip"))
    return parsed.groupBy("referrer").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(tagged, lg_k)).cast("bigint").alias("approx_ips")
    )


APPROX_DISTINCT_IPS_PER_SITE_SQL = f"""
SELECT {_SITE_DUCKDB} AS referrer, CAST(count(DISTINCT ip) AS BIGINT) AS approx_ips
FROM (SELECT {_field_duckdb(10)} AS r, {_field_duckdb(1)} AS ip FROM web_log_lines) GROUP BY 1
"""


def approx_bytes_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Estimated median and 95th percentile response size per status code."""
    hits = good_hits(spark, data_dir).where(F.col("bytes").isNotNull())
    q = F.percentile_approx("bytes", [0.5, 0.95], accuracy)
    return hits.groupBy("status").agg(q.alias("q")).select(
        "status", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p95")
    )


# --- visits ---------------------------------------------------------------------------


def sessions_of(hits: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Each client's visits: runs of hits with at most ``gap_seconds`` between them.

    Balanced for busy clients (see ``shoplens.operators.sessions``): hits are
    windowed per (ip, hour) and the pieces stitched per ip. The windowed
    hits are aggregated once, to one row per piece and path, and saved
    with a checkpoint; the piece summaries and the distinct paths per visit
    both come from that table, so the sort behind the window runs once.
    """
    local = local_sessions(hits.select("ip", "ts", "path"), "ip", "ts", gap_seconds)
    piece_paths = checkpointed(
        local.groupBy("ip", "_bucket", "_local", "path").agg(
            F.min("ts").alias("_first"), F.max("ts").alias("_last"), F.count(F.lit(1)).alias("_events")
        )
    )
    pieces = stitch_pieces(
        piece_paths.groupBy("ip", "_bucket", "_local").agg(
            F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.sum("_events").alias("_events")
        ),
        "ip",
        gap_seconds,
    )
    sessions = pieces.groupBy("ip", "session_start").agg(
        F.max("_last").alias("session_end"), F.sum("_events").cast("bigint").alias("hits")
    )
    session_paths = (
        piece_paths.select("ip", "_bucket", "_local", "path")
        .join(pieces.select("ip", "_bucket", "_local", "session_start"), on=["ip", "_bucket", "_local"])
        .groupBy("ip", "session_start")
        .agg(F.count_distinct("path").alias("distinct_paths"))
    )
    return sessions.join(session_paths, on=["ip", "session_start"]).select(
        "ip", "session_start", "session_end", "hits", "distinct_paths"
    )


def ip_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Visits per client address, split by 30 minutes of silence."""
    return sessions_of(good_hits(spark, data_dir), gap_seconds)


IP_SESSIONS_SQL = f"""
WITH h AS (SELECT ip, ts, path FROM ({GOOD_HITS_DUCKDB})),
f AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
      FROM h WINDOW w AS (PARTITION BY ip ORDER BY ts)),
g AS (SELECT *, sum(s) OVER (PARTITION BY ip ORDER BY ts, s DESC ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT ip, min(ts) AS session_start, max(ts) AS session_end, CAST(count(*) AS BIGINT) AS hits,
       CAST(count(DISTINCT path) AS BIGINT) AS distinct_paths
FROM g GROUP BY ip, sid
"""


def page_transitions(hits: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Weighted moves between different pages (query removed) inside visits.

    Within a visit, hits are ordered by time and then page; each pair of
    consecutive hits on different pages is one move. One windowed pass over
    (ip, hour) pieces emits a tagged row for every move inside a piece and
    for each piece's first and last hit; one aggregation turns those into
    move weights and piece endpoints, a small table saved with a checkpoint.
    The pieces are then stitched into visits, and a move that spans two
    pieces of the same visit joins one piece's last page to the next
    piece's first. The log is sorted once. Returns ``src``, ``dst``,
    ``weight``.
    """
    pages = hits.select("ip", "ts", strip_query("path").alias("page"))
    local = local_sessions(pages, "ip", "ts", gap_seconds, tie_break="page")
    w = Window.partitionBy("ip", "_bucket").orderBy("ts", "page")
    marked = local.select(
        "ip",
        "_bucket",
        "_local",
        "ts",
        "page",
        F.lag("page").over(w).alias("prev_page"),
        F.coalesce(F.lag("_local").over(w) == F.col("_local"), F.lit(False)).alias("continues"),
        F.coalesce(F.lead("_local").over(w) != F.col("_local"), F.lit(True)).alias("is_last"),
    )

    def tagged(kind: int, src, dst, in_piece: bool):
        def piece(name, cast):
            return (F.col(name) if in_piece else F.lit(None).cast(cast)).alias(name)

        return F.struct(
            F.lit(kind).alias("kind"),
            src.alias("src"),
            dst.alias("dst"),
            piece("ip", "string"),
            piece("_bucket", "timestamp_ntz"),
            piece("_local", "bigint"),
            (F.col("ts") if in_piece else F.lit(None).cast("timestamp_ntz")).alias("ts"),
        )

    move = F.when(
        F.col("continues") & (F.col("prev_page") != F.col("page")),
        tagged(0, F.col("prev_page"), F.col("page"), in_piece=False),
    )
    first = F.when(~F.col("continues"), tagged(1, F.col("page"), F.lit(None).cast("string"), in_piece=True))
    last = F.when(F.col("is_last"), tagged(2, F.col("page"), F.lit(None).cast("string"), in_piece=True))
    emitted = marked.select(F.inline(F.filter(F.array(move, first, last), lambda x: x.isNotNull())))
    summary = checkpointed(
        emitted.groupBy("kind", "src", "dst", "ip", "_bucket", "_local").agg(
            F.count(F.lit(1)).alias("n"), F.min("ts").alias("ts")
        )
    )
    inner = summary.where(F.col("kind") == 0).select("src", "dst", F.col("n").alias("weight"))
    firsts = summary.where(F.col("kind") == 1).select(
        "ip", "_bucket", "_local", F.col("ts").alias("_first"), F.col("src").alias("_head")
    )
    lasts = summary.where(F.col("kind") == 2).select(
        "ip", "_bucket", "_local", F.col("ts").alias("_last"), F.col("src").alias("_tail")
    )
    pieces = stitch_pieces(firsts.join(lasts, on=["ip", "_bucket", "_local"]), "ip", gap_seconds)
    order = Window.partitionBy("ip").orderBy("_first", "_bucket", "_local")
    across = (
        pieces.select(
            F.lag("_tail").over(order).alias("src"),
            F.col("_head").alias("dst"),
            F.col("starts_session"),
        )
        .where(~F.col("starts_session") & (F.col("src") != F.col("dst")))
        .select("src", "dst", F.lit(1).cast("bigint").alias("weight"))
    )
    return inner.unionByName(across).groupBy("src", "dst").agg(F.sum("weight").cast("double").alias("weight"))


PAGE_TRANSITIONS_SQL = f"""
WITH h AS (SELECT ip, ts, split_part(path, '?', 1) AS page FROM ({GOOD_HITS_DUCKDB})),
f AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
      FROM h WINDOW w AS (PARTITION BY ip ORDER BY ts, page)),
g AS (SELECT *, sum(s) OVER (PARTITION BY ip ORDER BY ts, page ROWS UNBOUNDED PRECEDING) AS sid FROM f),
t AS (SELECT lag(page) OVER (PARTITION BY ip, sid ORDER BY ts, page) AS src, page AS dst FROM g)
SELECT src, dst, CAST(count(*) AS DOUBLE) AS weight FROM t WHERE src IS NOT NULL AND src <> dst GROUP BY 1, 2
"""


def page_transition_rank(
    spark: SparkSession, data_dir: str, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """PageRank of site pages over the weighted moves of visitors between them."""
    hits = good_hits(spark, data_dir)
    nodes = hits.select(strip_query("path").alias("node")).distinct()
    edges = page_transitions(hits)
    ranked = pagerank(nodes, edges, damping=damping, tolerance=tolerance)
    return ranked.select(F.col("node").alias("path"), "rank")


# --- which sites bring buyers -------------------------------------------------------------

CHECKOUT_PATH = "/shop/checkout"
LOOKBACK_DAYS = 30


def site_credit_of(hits: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Checkouts per site that last referred the client, within ``lookback_days``; ``-`` without such a site.

    At one time the least site counts. A busy client's hits are spread over
    many tasks (see ``last_known``).
    """
    checkout = strip_query("path") == CHECKOUT_PATH
    seen = hits.select("ip", "ts", referrer_site("referrer").alias("site"), checkout.cast("int").alias("checkout"))
    moments = seen.where("site IS NOT NULL OR checkout = 1").groupBy("ip", "ts").agg(
        F.min("site").alias("site"), F.sum("checkout").alias("checkouts")
    )
    paid = last_known(moments, "ip", "ts", "site", truncate_to_hour("ts")).where("checkouts > 0")
    recent = F.timestamp_add("DAY", F.lit(lookback_days), F.col("known_at")) >= F.col("ts")
    credited = F.when(recent, F.col("known")).otherwise("-")
    clients = paid.groupBy(credited.alias("site"), "ip").agg(F.sum("checkouts").alias("checkouts"))
    return clients.groupBy("site").agg(F.sum("checkouts").alias("checkouts"), F.count(F.lit(1)).alias("clients"))


def checkout_site_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop checkouts and buyers that each site brought."""
    return site_credit_of(good_hits(spark, data_dir))


CHECKOUT_SITE_CREDIT_SQL = f"""
WITH h AS ({GOOD_HITS_DUCKDB}),
r AS (SELECT ip, ts AS at_ts, min({_SITE_DUCKDB.replace("(r,", "(referrer,")}) AS site FROM h WHERE referrer IS NOT NULL GROUP BY ALL),
c AS (SELECT ip, ts FROM h WHERE split_part(path, '?', 1) = '/shop/checkout'),
m AS (SELECT c.ip, CASE WHEN at_ts >= c.ts - INTERVAL 30 DAY THEN site ELSE '-' END AS site
      FROM c ASOF LEFT JOIN r ON c.ip = r.ip AND c.ts >= r.at_ts)
SELECT site, CAST(count(*) AS BIGINT) AS checkouts, CAST(count(DISTINCT ip) AS BIGINT) AS clients FROM m GROUP BY site
"""
