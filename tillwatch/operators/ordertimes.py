"""Date and time jobs over order time records (``order_times``).

Each job enriches or normalises every record with built-in, code-generated
expressions; none shuffles except the store-zone lookups, which join the small
store directory.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions import temporal as TM

HOME_ZONE = "Asia/Shanghai"
HOME_OFFSET = "+08:00"

_DAY = TM.US_PER_DAY
_H, _M, _S = TM.US_PER_HOUR, TM.US_PER_MINUTE, TM.US_PER_SECOND


def assemble_order_datetimes(ot: DataFrame) -> DataFrame:
    """Order date, time of day and local date-time from the separately entered fields."""
    d = TM.make_date_or_null(F.col("y"), F.col("mo"), F.col("dd"))
    tod = TM.time_of_day_us(F.col("hh"), F.col("mi"), F.col("ss"))
    return ot.select("rec_id", d.alias("order_date"), tod.alias("order_tod_us")).withColumn(
        "order_local", TM.at_time_of_day(F.col("order_date"), F.col("order_tod_us")))


def order_calendar_fields(ot: DataFrame, col: str = "promised_on") -> DataFrame:
    d = F.col(col)
    return ot.select(
        "rec_id",
        F.year(d).alias("year"), TM.month_name(d).alias("month_name"), F.month(d).alias("month"),
        F.dayofmonth(d).alias("day_of_month"), TM.weekday_name(d).alias("day_of_week"),
        F.dayofyear(d).alias("day_of_year"), TM.year_length(d).alias("year_length"),
        TM.month_length(d).alias("month_length"), (TM.year_length(d) == 366).alias("is_leap"))


def shift_promised_dates(ot: DataFrame, col: str = "promised_on") -> DataFrame:
    """One year, month and day back and forward; year and month moves clamp to month end."""
    d = F.col(col)
    return ot.select(
        "rec_id",
        F.add_months(d, -12).alias("minus_1_year"), F.add_months(d, -1).alias("minus_1_month"),
        F.date_add(d, -1).alias("minus_1_day"), F.add_months(d, 12).alias("plus_1_year"),
        F.add_months(d, 1).alias("plus_1_month"), F.date_add(d, 1).alias("plus_1_day"))


def compare_promised_dates(ot: DataFrame) -> DataFrame:
    """Is the promised date after, before or on the wall-clock date of the order?"""
    p, d = F.col("promised_on"), F.to_date(F.col("local_ts"))
    return ot.select("rec_id", (p > d).alias("is_after"), (p < d).alias("is_before"), (p == d).alias("is_equal"))


def promised_period_anchors(ot: DataFrame, col: str = "promised_on") -> DataFrame:
    d = F.col(col)
    return ot.select(
        "rec_id",
        F.trunc(d, "month").alias("first_of_month"),
        F.date_add(F.last_day(d), 1).alias("first_of_next_month"),
        F.make_date(F.year(d) + 1, F.lit(1), F.lit(1)).alias("first_of_next_year"),
        F.make_date(F.year(d), F.month(d), F.lit(2)).alias("second_of_month"),
        F.last_day(d).alias("last_of_month"),
        TM.previous_weekday(d, "SUN").alias("previous_sunday"),
        F.next_day(d, "MON").alias("next_monday"))


def slot_clock_fields(ot: DataFrame, col: str = "slot_start_us") -> DataFrame:
    us = F.col(col)
    return ot.select(
        "rec_id",
        F.floor(us / F.lit(_H)).cast("int").alias("slot_hour"),
        F.pmod(F.floor(us / F.lit(_M)), F.lit(60)).cast("int").alias("slot_minute"),
        F.pmod(F.floor(us / F.lit(_S)), F.lit(60)).cast("int").alias("slot_second"))


def shift_slot_times(ot: DataFrame, col: str = "slot_start_us") -> DataFrame:
    us = F.col(col)
    return ot.select(
        "rec_id",
        TM.shift_time_of_day(us, _H).alias("plus_1_hour"), TM.shift_time_of_day(us, _M).alias("plus_1_minute"),
        TM.shift_time_of_day(us, _S).alias("plus_1_second"), TM.shift_time_of_day(us, -_H).alias("minus_1_hour"),
        TM.shift_time_of_day(us, -_M).alias("minus_1_minute"), TM.shift_time_of_day(us, -_S).alias("minus_1_second"))


def format_order_datetimes(ot: DataFrame, col: str = "local_ts") -> DataFrame:
    """Export renderings of the order wall clock: compact, ISO, 12-hour, 24-hour, Chinese."""
    t = F.col(col)
    return ot.select(
        "rec_id",
        F.date_format(t, "yyyyMMdd").alias("basic_date"),
        F.date_format(t, "yyyy-MM-dd").alias("iso_date"),
        TM.iso_time(t).alias("iso_time"),
        F.date_format(t, "hh:mm:ss").alias("time_12h"),
        F.date_format(t, "yyyy-MM-dd hh:mm:ss").alias("datetime_12h"),
        F.date_format(t, "yyyy-MM-dd HH:mm:ss").alias("datetime_24h"),
        F.date_format(t, "yyyy年MM月dd日").alias("chinese_date"))


_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIME_RE = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_DATETIME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _strict_date(s: Column) -> Column:
    return F.when(s.rlike(_DATE_RE), F.try_to_timestamp(s, F.lit("yyyy-MM-dd")).cast("timestamp_ntz").cast("date"))


def _strict_time(s: Column) -> Column:
    h, m, sec = (F.substring(s, i, 2).cast("int") for i in (1, 4, 7))
    return F.when(s.rlike(_TIME_RE), TM.time_of_day_us(h, m, sec))


def parse_order_datetimes(ot: DataFrame) -> DataFrame:
    """Type the entered date, time and date-time text; anything but the standard layout is NULL."""
    sdt = F.col("datetime_text")
    d_part = F.when(sdt.rlike(_DATETIME_RE), _strict_date(F.substring(sdt, 1, 10)))
    t_part = F.when(sdt.rlike(_DATETIME_RE), _strict_time(F.substring(sdt, 12, 8)))
    local = TM.at_time_of_day(d_part, t_part)
    return ot.select(
        "rec_id",
        _strict_date(F.col("date_text")).alias("order_date"),
        _strict_time(F.col("time_text")).alias("order_tod_us"),
        local.alias("order_local"),
        F.to_date(local).alias("datetime_date"))


def local_to_epoch(ot: DataFrame, col: str = "local_ts", zone: str = HOME_ZONE,
                   offset: str = HOME_OFFSET) -> DataFrame:
    """Wall-clock times read in the home zone (and at a fixed offset) as epoch seconds and ms."""
    inst = TM.wall_clock_to_instant(F.col(col), zone)
    return ot.select(
        "rec_id",
        F.unix_seconds(inst).alias("epoch_s"),
        F.unix_millis(inst).alias("epoch_ms"),
        F.unix_millis(TM.wall_clock_to_instant(F.col(col), offset)).alias("epoch_ms_plus8"))


def order_instant_by_store(ot: DataFrame, stores: DataFrame) -> DataFrame:
    """Each order's wall clock read in the time zone of the store that took it."""
    dim = stores.select("store_id", F.col("zone").alias("store_zone"))
    df = ot.select("rec_id", "store_id", "local_ts").join(dim, "store_id", "left")
    return df.select(
        "rec_id", "store_id", "store_zone",
        TM.wall_clock_to_instant(F.col("local_ts"), F.col("store_zone")).alias("order_instant"))


def _zone_ids(spark: SparkSession) -> list[str]:
    """Region zone ids known to the JVM that does the conversions (the tz database
    of the Python runtime where the JVM is not reachable from this process)."""
    try:
        return sorted(str(z) for z in spark._jvm.java.time.ZoneId.getAvailableZoneIds())
    except Exception:
        import zoneinfo
        return sorted(zoneinfo.available_timezones())


def canonical_zone(spark: SparkSession, zone: Column) -> Column:
    """A zone text as Spark takes it, or NULL when the text is not a valid zone.

    Valid: an exact region id, 'UTC', 'GMT', 'Z', '+HH:MM' / '-HH:MM', or 'UTC'/'GMT'
    followed by a sign and a one- or two-digit hour with optional ':MM'.
    """
    offset = r"^[+-][0-9]{2}:[0-9]{2}\z"
    prefixed = r"^(UTC|GMT)([+-])([0-9]{1,2})(:([0-9]{2}))?\z"
    sign = F.regexp_extract(zone, prefixed, 2)
    hh = F.lpad(F.regexp_extract(zone, prefixed, 3), 2, "0")
    mm = F.regexp_extract(zone, prefixed, 5)
    from_prefixed = F.concat(sign, hh, F.lit(":"), F.when(mm == "", F.lit("00")).otherwise(mm))
    cand = (F.when(zone.isin("UTC", "GMT", "Z"), F.lit("UTC"))
             .when(zone.rlike(offset), zone)
             .when(zone.rlike(prefixed), from_prefixed)
             .when(zone.isin(*_zone_ids(spark)), zone))
    in_range = (F.substring(cand, 2, 2).cast("int") * 60 + F.substring(cand, 5, 2).cast("int")) <= 18 * 60
    return F.when(cand.rlike(offset), F.when(in_range & (F.substring(cand, 5, 2).cast("int") < 60), cand)) \
        .otherwise(cand)


def order_instant_by_row_zone(ot: DataFrame) -> DataFrame:
    """Each order's wall clock read in the zone text the device reported; invalid zones flagged."""
    z = canonical_zone(ot.sparkSession, F.col("zone"))
    df = ot.select("rec_id", "local_ts", z.alias("_z"))
    inst = F.when(F.col("_z").isNotNull(), TM.wall_clock_to_instant(F.col("local_ts"), F.col("_z")))
    return df.select("rec_id", F.col("_z").isNotNull().alias("zone_valid"), inst.alias("order_instant"),
                     F.unix_millis(inst).alias("epoch_ms"))


def convert_paid_instants(ot: DataFrame, zone: str = HOME_ZONE) -> DataFrame:
    p = F.col("paid_at")
    return ot.select(
        "rec_id",
        F.unix_seconds(p).alias("paid_epoch_s"),
        F.unix_millis(p).alias("paid_epoch_ms"),
        F.timestamp_seconds(F.unix_seconds(p)).alias("paid_at_second"),
        TM.instant_to_wall_clock(p, zone).alias("paid_local"),
        F.timestamp_millis(F.col("paid_epoch_ms")).alias("settled_at"))


def stamp_processing_time(ot: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Stamp every record with one load time: date, time of day, wall clock, instant, epoch ms.

    ``now`` (an aware datetime) stands for the clock; without it Spark's
    ``current_timestamp()``, fixed once per query, is used. Wall-clock fields are UTC.
    """
    if now is None:
        inst = F.current_timestamp()
    else:
        us = int(now.timestamp()) * 1_000_000 + now.microsecond
        inst = F.timestamp_micros(F.lit(us))
    us_col = F.unix_micros(inst)
    return ot.select(
        "rec_id",
        TM.utc_date(inst).alias("load_date"),
        F.pmod(us_col, F.lit(_DAY)).alias("load_tod_us"),
        inst.cast("timestamp_ntz").alias("load_local"),
        inst.alias("load_instant"),
        F.unix_millis(inst).alias("load_epoch_ms"))


def normalize_order_times(ot: DataFrame, stores: DataFrame) -> DataFrame:
    """One trusted wall clock and instant per record: typed text, else fields, else the device clock."""
    # The three candidate times come from the same record, so one projection computes them.
    df = _normalized_projection(ot)
    dim = stores.select("store_id", F.col("zone").alias("_zone"))
    df = df.join(dim, "store_id", "left")
    return df.select(
        "rec_id", "order_id", "store_id", "order_local", "time_source",
        TM.wall_clock_to_instant(F.col("order_local"), F.col("_zone")).alias("order_instant"),
        "promised_on", "paid_at", F.timestamp_millis(F.col("paid_epoch_ms")).alias("settled_at"))


def _normalized_projection(ot: DataFrame) -> DataFrame:
    sdt = F.col("datetime_text")
    d_part = F.when(sdt.rlike(_DATETIME_RE), _strict_date(F.substring(sdt, 1, 10)))
    t_part = F.when(sdt.rlike(_DATETIME_RE), _strict_time(F.substring(sdt, 12, 8)))
    text = TM.at_time_of_day(d_part, t_part)
    fields = TM.at_time_of_day(TM.make_date_or_null(F.col("y"), F.col("mo"), F.col("dd")),
                               TM.time_of_day_us(F.col("hh"), F.col("mi"), F.col("ss")))
    wall = F.col("local_ts")
    return ot.select(
        "rec_id", "order_id", "store_id", "promised_on", "paid_at", "paid_epoch_ms",
        F.coalesce(text, fields, wall).alias("order_local"),
        F.when(text.isNotNull(), "text").when(fields.isNotNull(), "fields")
         .when(wall.isNotNull(), "wall_clock").alias("time_source"))
