"""Raw JSON feeds: scanning lines and parsing them into typed events.

The three feeds (ae scored business events, captcha verifications, fp device
fingerprints) arrive as JSON lines. One parser handles all of them: it reads
the top-level fields and the nested containers of a line in one pass, looks
again at a container that is no object (one written as text counts, any other
blanks its fields instead of discarding the whole event), and tags each line
with the first input rule it fails. The
readers, the data-quality funnel and the reject counts are all projections of
that one tagged frame, so every rule is written once.

Keys inside the `features` / `feature` containers contain dots
(`profile.smid`); they are single JSON keys and are read with getField.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskledger.config import DEFAULT, Settings
from riskledger.functions.columns import (
    clean_id,
    compute_once,
    flag_is_one,
    integer_or_null,
    is_blank,
    is_placeholder,
    truncated_integer,
)
from riskledger.sources.tables import FEED_TABLES, Days, read_table, select_days

FEEDS = ("ae", "captcha", "fp")

# Order of the input rules; each line is tagged with the first one it fails.
REASONS = ("blank", "malformed", "bad_org", "excluded_org", "bad_os", "bad_step", "kept")

_S = T.StringType()

# Top-level fields of all three feeds, all read as text. A field holding an
# object or array comes back as its JSON text.
_TOP_SCHEMA = T.StructType(
    [T.StructField(n, _S) for n in (
        "organization", "org", "timestamp", "t", "step", "smid", "ip",
        "data", "features", "feature",
    )]
)

# `data`: ae carries tokenId and ip, fp carries os.
_DATA_SCHEMA = T.StructType([T.StructField(n, _S) for n in ("tokenId", "ip", "os")])

# `features` (ae) and `feature` / `features` (captcha); the dots are part of the keys.
_FEATURE_SCHEMA = T.StructType([T.StructField(n, _S) for n in (
    "profile.smid", "profile.smid_os", "profile.token_score_v1", "profile.proxyip",
    "profile.proxyip_catch_time", "profile.phone", "profile.phone_i_histo_black",
    "data.tokenId", "data.ip", "captcha.os",
)])

# A line with its containers read in place.
_NESTED_SCHEMA = T.StructType(
    [field for field in _TOP_SCHEMA if field.name not in ("data", "features", "feature")]
    + [T.StructField("data", _DATA_SCHEMA), T.StructField("features", _FEATURE_SCHEMA),
       T.StructField("feature", _FEATURE_SCHEMA)]
)

PARSED_COLUMNS = (
    "source", "dt", "file_name", "line", "reason", "organization", "ts_ms", "tokenid",
    "ip", "smid", "os", "phone", "score", "proxyip", "proxy_catch_ms", "phone_black", "step",
)


def feed_lines(spark: SparkSession, tables_dir: str, feed: str, days: Days = None) -> DataFrame:
    """Raw lines of one feed as (source, dt, file_name, line), optionally for some days."""
    if feed not in FEED_TABLES:
        raise ValueError(f"unknown feed {feed!r}; expected one of {FEEDS}")
    df = select_days(read_table(spark, tables_dir, FEED_TABLES[feed]), days)
    return df.select(F.lit(feed).alias("source"), "dt", "file_name", "line")


def all_feed_lines(spark: SparkSession, tables_dir: str, days: Days = None) -> DataFrame:
    """Raw lines of the three feeds, each tagged with the feed it was delivered in."""
    frames = [feed_lines(spark, tables_dir, f, days) for f in FEEDS]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def scan_feed_files(spark: SparkSession, feed_root: str, paths: list[str] | None = None) -> DataFrame:
    """Every raw line of one feed stored as text files under feed_root/dt=yyyyMMdd/, or of some of the files.

    Returns (dt, file_name, line): the day of the folder and the base name of
    the file that each line came from. LF, CR and CRLF end a line.
    """
    df = spark.read.option("basePath", feed_root).text(paths or feed_root)
    return df.select(
        F.col("dt").cast("int").alias("dt"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("line"),
    )


def source_from_file_name(file_name: Column) -> Column:
    """Feed chosen by the base name of the source file: ae*, captcha*, else fp."""
    base = F.element_at(F.split(file_name, "/"), -1)
    return (
        F.when(base.startswith("ae"), F.lit("ae"))
        .when(base.startswith("captcha"), F.lit("captcha"))
        .otherwise(F.lit("fp"))
    )


def route_by_file_name(lines: DataFrame) -> DataFrame:
    """Re-tag mixed lines with the feed named by their file, whatever table held them."""
    return lines.withColumn("source", source_from_file_name(F.col("file_name")))


def _feature(container: Column, key: str) -> Column:
    return container.getField(key)


def _only_object(line: Column, fields: T.StructType = _TOP_SCHEMA) -> Column:
    """Some of the line's top-level fields when it is exactly one JSON object, else NULL.

    Read as an array around the line, a line with two objects has two elements,
    and one with text after its object does not parse. The elements are handed on
    through transform, as naming them twice would parse the line twice.
    """
    elements = F.from_json(
        F.concat(F.lit("["), line, F.lit("]")), T.ArrayType(fields), {"allowSingleQuotes": "false"}
    )
    only = F.transform(F.array(elements), lambda found: F.when(F.size(found) == 1, F.get(found, F.lit(0))))
    return F.get(only, F.lit(0))


def reject_reason(line: Column) -> Column:
    """"blank" or "malformed" for lines that hold no event, else NULL.

    Text fields take any value, so one of them shows as well as all whether the line parses.
    """
    one = T.StructType([T.StructField("organization", _S)])
    return F.when(_only_object(line, one).isNull(), _no_event(line))


def _no_event(line: Column) -> Column:
    """Why a line without an object has none; a blank one never has, so only such lines are searched for text."""
    return F.when(is_blank(line), F.lit("blank")).otherwise(F.lit("malformed"))


def parse_feed_lines(lines: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Parse (source, dt, file_name, line) rows into typed, rule-tagged events.

    Every input line gives one row. `reason` is the first failed rule out of
    REASONS ("kept" when none fails). Identifier placeholders become NULL;
    numbers are accepted as JSON numbers or numeric strings.
    """
    src = F.col("source")
    is_ae, is_captcha, is_fp = src == "ae", src == "captcha", src == "fp"
    df = lines.select("source", "dt", "file_name", "line", _only_object(F.col("line"), _NESTED_SCHEMA).alias("_j"))
    j = F.col("_j")

    # Only lines without the container they should have are read a second time.
    texts = _only_object(F.col("line"))
    container_text = F.when(is_captcha, F.coalesce(texts["feature"], texts["features"])).otherwise(texts["features"])
    container = F.when(is_captcha, j["feature"]).otherwise(j["features"])
    feat = F.when(is_fp | container.isNotNull(), container).otherwise(F.from_json(container_text, _FEATURE_SCHEMA))
    data = F.when(is_captcha | j["data"].isNotNull(), j["data"]).otherwise(F.from_json(texts["data"], _DATA_SCHEMA))
    df = df.select("*", feat.alias("_f"), data.alias("_d"))
    f, d = F.col("_f"), F.col("_d")

    # The raw fields get a step of their own: the rules name them several times,
    # and one step with everything is too long for Java to compile.
    df = df.select(
        "source", "dt", "file_name", "line",
        j.isNull().alias("_malformed"),
        F.when(is_fp, j["org"]).otherwise(j["organization"]).alias("_org"),
        F.when(is_ae, _feature(f, "profile.smid_os"))
        .when(is_captcha, _feature(f, "captcha.os"))
        .otherwise(d["os"]).alias("_os"),
        F.when(is_fp, j["t"]).otherwise(j["timestamp"]).alias("_time"),
        F.when(is_ae, d["tokenId"]).when(is_captcha, _feature(f, "data.tokenId")).alias("_token"),
        F.when(is_ae, d["ip"]).when(is_captcha, _feature(f, "data.ip")).otherwise(j["ip"]).alias("_ip"),
        F.when(is_fp, j["smid"]).otherwise(_feature(f, "profile.smid")).alias("_smid"),
        F.when(is_ae, _feature(f, "profile.phone")).alias("_phone"),
        F.when(is_ae, _feature(f, "profile.token_score_v1")).alias("_score"),
        F.when(is_ae, _feature(f, "profile.proxyip")).alias("_proxyip"),
        F.when(is_ae, _feature(f, "profile.proxyip_catch_time")).alias("_catch_time"),
        F.when(is_ae, _feature(f, "profile.phone_i_histo_black")).alias("_phone_black"),
        F.when(is_captcha, j["step"]).alias("_step"),
    )
    whole = integer_or_null(F.col("_time"))
    ts_ms = F.when(is_fp, F.try_multiply(whole, F.lit(1000))).otherwise(whole)

    ph = settings.placeholders
    tokenid = clean_id(F.col("_token"), ph)
    if settings.keep_captcha_placeholders:
        tokenid = F.when(is_captcha, F.coalesce("_token", F.lit("#"))).otherwise(tokenid)

    reason = (
        F.when(F.col("_malformed"), _no_event(F.col("line")))
        .when(is_placeholder(F.col("_org"), ph), F.lit("bad_org"))
        .when(F.col("_org").isin(list(settings.excluded_orgs)), F.lit("excluded_org"))
        .when(~F.coalesce(F.col("_os").isin(list(settings.mobile_os)), F.lit(False)), F.lit("bad_os"))
        .when(
            is_captcha & ~F.coalesce(F.col("_step") == F.lit(settings.verified_step), F.lit(False)),
            F.lit("bad_step"),
        )
        .otherwise(F.lit("kept"))
    )
    return compute_once(df, [
        F.col("source"),
        F.col("dt"),
        F.col("file_name"),
        F.col("line"),
        reason.alias("reason"),
        F.col("_org").alias("organization"),
        ts_ms.alias("ts_ms"),
        tokenid.alias("tokenid"),
        clean_id(F.col("_ip"), ph).alias("ip"),
        clean_id(F.col("_smid"), ph).alias("smid"),
        F.col("_os").alias("os"),
        clean_id(F.col("_phone"), ph).alias("phone"),
        F.when(is_ae, truncated_integer(F.col("_score"))).alias("score"),
        F.when(is_ae, flag_is_one(F.col("_proxyip"))).alias("proxyip"),
        F.when(is_ae, truncated_integer(F.col("_catch_time"))).alias("proxy_catch_ms"),
        F.when(is_ae, flag_is_one(F.col("_phone_black"))).alias("phone_black"),
        F.col("_step").alias("step"),
    ])


def kept_events(parsed: DataFrame) -> DataFrame:
    """Events that pass every input rule."""
    return parsed.where(F.col("reason") == F.lit("kept"))


AE_COLUMNS = (
    "dt", "organization", "ts_ms", "tokenid", "ip", "smid", "os", "phone", "score",
    "proxyip", "proxy_catch_ms", "phone_black",
)
CAPTCHA_COLUMNS = ("dt", "organization", "ts_ms", "tokenid", "ip", "smid", "os")
FP_COLUMNS = ("dt", "organization", "ts_ms", "smid", "ip", "os")
MIXED_COLUMNS = ("dt", "source", "organization", "ts_ms", "smid", "tokenid", "ip", "os", "phone")


def read_feed(spark: SparkSession, tables_dir: str, feed: str, days: Days = None,
              settings: Settings = DEFAULT) -> DataFrame:
    """Typed events of one feed that pass the input rules."""
    columns = {"ae": AE_COLUMNS, "captcha": CAPTCHA_COLUMNS, "fp": FP_COLUMNS}[feed]
    parsed = parse_feed_lines(feed_lines(spark, tables_dir, feed, days), settings)
    return kept_events(parsed).select(*columns)


def read_mixed_feeds(lines: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Parse lines of any feed, choosing each line's schema from its file's base name."""
    parsed = parse_feed_lines(route_by_file_name(lines), settings)
    return kept_events(parsed).select(*MIXED_COLUMNS)
