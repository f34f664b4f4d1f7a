"""API stability: access-log requests, endpoint timeouts and latency reports.

Request lines are tab-separated. Field 4 (from 0) is `reqUri=<path>` and the
last field is `cost=<latency>`. Two layouts exist: with at most 8 fields,
field 6 is `params=<JSON>` whose key `organization` names the tenant; with
more, field 6 is `org=<tenant>`. Values are everything after a field's first
'=', so JSON containing '=' stays intact, and trailing empty fields (a
trailing tab) are ignored.

The timeout list is a small dimension table joined by broadcast after its
size is checked; the report is one aggregation over grouping sets
(endpoint + tenant, endpoint alone), partially aggregated before the shuffle,
so an endpoint carrying most of the traffic does not skew it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskledger.config import DEFAULT, Settings
from riskledger.functions.columns import compute_once, is_blank

# Substrings a log line must contain to be a usable request line.
REQUEST_MARKERS = ("reqUri=", "cost=", '"organization":', '"os":')

STABILITY_COLUMNS = ("URI", "organization", "avg_time_consuming", "event_cnt", "overtime_cnt")


def is_request_line(line: Column) -> Column:
    cond = None
    for marker in REQUEST_MARKERS:
        c = line.contains(marker)
        cond = c if cond is None else cond & c
    return cond


def keep_request_lines(log: DataFrame) -> DataFrame:
    """Lines containing every request marker, unchanged (trailing tabs included)."""
    return log.where(is_request_line(F.col("line")))


def _after_first_eq(field: Column) -> Column:
    return F.when(field.contains("="), field.substr(F.instr(field, "=") + 1, F.length(field)))


def _decimal_number(text: Column) -> Column:
    """The number as a double when text is a plain decimal number (not NaN/Infinity)."""
    return F.when(text.try_cast("decimal(38,10)").isNotNull(), text.try_cast("double"))


def parse_request_lines(log: DataFrame) -> DataFrame:
    """Request lines as (dt, line, uri, organization, cost, reason).

    reason is "ok", "bad_cost" (cost not a number) or "bad_json" (organization
    JSON of the short layout does not parse). Only lines with every marker
    are considered.
    """
    fields = F.split(F.regexp_replace(F.col("line"), r"\t+$", ""), "\t", -1)
    lines = keep_request_lines(log).select("dt", "line", fields.alias("_f"))
    f = F.col("_f")
    n = F.size(f)
    uri = _after_first_eq(F.try_element_at(f, F.lit(5)))
    cost = _decimal_number(_after_first_eq(F.element_at(f, -1)))
    field6 = _after_first_eq(F.try_element_at(f, F.lit(7)))
    json_ok = F.get_json_object(field6, "$").isNotNull()
    org_short = F.coalesce(F.get_json_object(field6, "$.organization"), F.lit("#"))
    short = n <= 8
    organization = F.when(short, org_short).otherwise(field6)
    reason = (
        F.when(cost.isNull(), F.lit("bad_cost"))
        .when(short & ~json_ok, F.lit("bad_json"))
        .otherwise(F.lit("ok"))
    )
    return compute_once(lines, [
        F.col("dt"), F.col("line"), uri.alias("uri"), organization.alias("organization"),
        cost.alias("cost"), reason.alias("reason"),
    ])


def read_requests(log: DataFrame) -> DataFrame:
    """Parsed request rows (dt, uri, organization, cost); unparseable lines give none."""
    parsed = parse_request_lines(log)
    return parsed.where((F.col("reason") == "ok") & F.col("uri").isNotNull()).select(
        "dt", "uri", "organization", "cost"
    )


@dataclass(frozen=True)
class Thresholds:
    """Validated timeout list: one row per URI, and how many URIs it holds."""

    table: DataFrame
    rows: int


def read_thresholds(timeouts: DataFrame) -> Thresholds:
    """Collapse identical repeats; fail when one URI has two different timeouts.

    URIs are kept verbatim: no slash is added or removed, case and blanks matter.
    """
    distinct = timeouts.select("uri", F.col("timeout").cast("double").alias("timeout")).distinct()
    per_uri = distinct.groupBy("uri").agg(F.count("*").alias("n"))
    stats = per_uri.agg(
        F.coalesce(F.max("n"), F.lit(0)).alias("worst"), F.count("*").alias("uris")
    ).first()
    if stats["worst"] > 1:
        bad = [r["uri"] for r in per_uri.where(F.col("n") > 1).select("uri").limit(10).collect()]
        raise ValueError(f"conflicting timeouts for endpoint(s): {bad}")
    return Thresholds(distinct, int(stats["uris"]))


def _lookup(thresholds: Thresholds, settings: Settings) -> DataFrame:
    t = thresholds.table.select(F.col("uri").alias("_t_uri"), F.col("timeout"))
    if thresholds.rows <= settings.broadcast_row_limit:
        return F.broadcast(t)
    return t


def flag_overtime(requests: DataFrame, thresholds: Thresholds,
                  settings: Settings = DEFAULT) -> DataFrame:
    """Each request with its endpoint's timeout and is_overtime (cost > timeout).

    Exact URI match; unknown endpoints get settings.default_timeout. The
    timeout list is unique per URI, so no request is ever multiplied.
    """
    joined = requests.join(_lookup(thresholds, settings), F.col("uri") == F.col("_t_uri"), "left")
    timeout = F.coalesce(F.col("timeout"), F.lit(float(settings.default_timeout)))
    return joined.select(
        "dt", "uri", "organization", "cost", timeout.alias("timeout"),
        F.when(F.col("cost") > timeout, F.lit(1)).otherwise(F.lit(0)).alias("is_overtime"),
    )


def stability_rows(flagged: DataFrame, by_day: bool = False,
                   settings: Settings = DEFAULT) -> DataFrame:
    """Per (URI, organization) and per URI ('all') figures, with an `_overall` marker."""
    keys = (["dt"] if by_day else []) + ["uri"]
    grouped = flagged.groupingSets([keys + ["organization"], keys], *keys, "organization").agg(
        F.avg("cost").alias("avg_time_consuming"),
        F.count("*").alias("event_cnt"),
        F.count_if(F.col("is_overtime") == 1).alias("overtime_cnt"),
        F.grouping("organization").alias("_g"),
    )
    overall = F.col("_g") == 1
    return grouped.select(
        *(["dt"] if by_day else []),
        F.col("uri").alias("URI"),
        F.when(overall, F.lit(settings.overall_label)).otherwise(F.col("organization")).alias(
            "organization"
        ),
        "avg_time_consuming",
        F.col("event_cnt").cast("bigint").alias("event_cnt"),
        F.col("overtime_cnt").cast("bigint").alias("overtime_cnt"),
        overall.alias("_overall"),
    )


def stability_report(flagged: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return stability_rows(flagged, settings=settings).drop("_overall")


def stability_report_by_day(flagged: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return stability_rows(flagged, by_day=True, settings=settings).drop("_overall")


# Latency percentiles reported per endpoint: median and the two tail points.
LATENCY_PERCENTILES = (0.5, 0.95, 0.99)


def latency_percentiles(requests: DataFrame, accuracy: int = 10_000,
                        settings: Settings = DEFAULT) -> DataFrame:
    """p50, p95 and p99 latency per (URI, tenant) and per URI (the overall label).

    Mean latency hides a heavy tail; these show it. Computed with
    percentile_approx: every task keeps a bounded summary per group and the
    summaries merge after the shuffle, so an endpoint carrying a quarter of
    all traffic needs no more memory than a small one and no group is ever
    collected. Each value is an observed latency whose rank is within
    n / accuracy of the exact rank (exact while a group has fewer than about
    accuracy / 2 requests). event_cnt counts every request, as in the
    stability report; requests without a latency are not ranked.
    """
    q = F.percentile_approx("cost", list(LATENCY_PERCENTILES), accuracy)
    grouped = requests.groupingSets([["uri", "organization"], ["uri"]], "uri", "organization").agg(
        F.count("*").alias("event_cnt"),
        F.count("cost").alias("timed_cnt"),
        q.alias("_q"),
        F.max("cost").alias("max_time_consuming"),
        F.grouping("organization").alias("_g"),
    )
    overall = F.col("_g") == 1
    names = [f"p{round(p * 100)}_time_consuming" for p in LATENCY_PERCENTILES]
    return grouped.select(
        F.col("uri").alias("URI"),
        F.when(overall, F.lit(settings.overall_label)).otherwise(F.col("organization")).alias(
            "organization"
        ),
        F.col("event_cnt").cast("bigint").alias("event_cnt"),
        F.col("timed_cnt").cast("bigint").alias("timed_cnt"),
        *[F.col("_q")[i].alias(n) for i, n in enumerate(names)],
        "max_time_consuming",
    )


def unmatched_endpoints(requests: DataFrame, thresholds: Thresholds,
                        settings: Settings = DEFAULT) -> DataFrame:
    """Request paths with no exactly equal timeout entry, with their traffic."""
    missing = requests.join(
        _lookup(thresholds, settings), F.col("uri") == F.col("_t_uri"), "left_anti"
    )
    return missing.groupBy("uri").agg(
        F.count("*").alias("requests"),
        F.count_distinct("organization").alias("tenants"),
        F.max("cost").alias("max_cost"),
    )


def request_rejects(log: DataFrame) -> DataFrame:
    """(source, dt, reason, rejects) for request lines whose cost or JSON does not parse."""
    parsed = parse_request_lines(log.where(~is_blank(F.col("line"))))
    bad = parsed.where(F.col("reason") != "ok")
    return bad.groupBy("dt", "reason").agg(F.count("*").alias("rejects")).select(
        F.lit("access_log").alias("source"), "dt", "reason", "rejects"
    )


def read_requests_legacy(log: DataFrame) -> DataFrame:
    """Request rows parsed the way the legacy stability job did.

    Each key=value field keeps only the text between its first and second
    '=', costs are single-precision floats, and the organization JSON is the
    cut text. Lines the legacy job could not parse (it stopped on them) are
    skipped here.
    """
    fields = F.split(F.regexp_replace(F.col("line"), r"\t+$", ""), "\t", -1)
    lines = keep_request_lines(log).select("dt", fields.alias("_f"))
    f = F.col("_f")

    def second_piece(field: Column) -> Column:
        return F.try_element_at(F.split(field, "=", -1), F.lit(2))

    uri = second_piece(F.try_element_at(f, F.lit(5)))
    cost = second_piece(F.element_at(f, -1)).try_cast("float")
    field6 = second_piece(F.try_element_at(f, F.lit(7)))
    short = F.size(f) <= 8
    json_ok = F.get_json_object(field6, "$").startswith("{")
    organization = F.when(
        short, F.coalesce(F.get_json_object(field6, "$.organization"), F.lit("#"))
    ).otherwise(field6)
    parsed = lines.select(
        "dt", uri.alias("uri"), organization.alias("organization"), cost.alias("cost"),
        (~short | json_ok).alias("_ok"),
    )
    # The legacy job took an empty value for a missing one and stopped.
    full = (F.col("uri") != "") & (F.col("organization") != "") & F.col("cost").isNotNull()
    return parsed.where(F.col("_ok") & full).drop("_ok")


def stability_report_legacy(requests: DataFrame, thresholds: Thresholds,
                            settings: Settings = DEFAULT) -> DataFrame:
    """Legacy figures: float timeouts and costs, overtime when timeout < cost, float means."""
    joined = requests.join(_lookup(thresholds, settings), F.col("uri") == F.col("_t_uri"), "left")
    timeout = F.coalesce(F.col("timeout").cast("float"), F.lit(0.0).cast("float"))
    flagged = joined.select(
        "dt", "uri", "organization", "cost",
        F.when(timeout < F.col("cost"), F.lit(1)).otherwise(F.lit(0)).alias("is_overtime"),
    )
    grouped = flagged.groupingSets([["uri", "organization"], ["uri"]], "uri", "organization").agg(
        F.sum("cost").alias("_sum"),
        F.count("*").alias("event_cnt"),
        F.count_if(F.col("is_overtime") == 1).alias("overtime_cnt"),
        F.grouping("organization").alias("_g"),
    )
    mean = (F.col("_sum").cast("float") / F.col("event_cnt").cast("float")).cast("float")
    return grouped.select(
        F.col("uri").alias("URI"),
        F.when(F.col("_g") == 1, F.lit(settings.overall_label)).otherwise(F.col("organization")).alias(
            "organization"
        ),
        mean.cast("double").alias("avg_time_consuming"),
        F.col("event_cnt").cast("bigint").alias("event_cnt"),
        F.col("overtime_cnt").cast("bigint").alias("overtime_cnt"),
    )
