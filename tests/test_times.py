import datetime as dt

from tillwatch.operators import ordertimes as OT

NTZ = dt.datetime
UTC = dt.timezone.utc

# Invented order time records: known calendar cases.
COLS = ("rec_id bigint, order_id bigint, store_id bigint, y int, mo int, dd int, hh int, mi int, ss int, "
        "date_text string, time_text string, datetime_text string, local_ts timestamp_ntz, zone string, "
        "paid_at timestamp, paid_epoch_ms bigint, promised_on date, slot_start_us bigint")


def rec(i, **kw):
    base = dict(rec_id=i, order_id=i, store_id=None, y=None, mo=None, dd=None, hh=0, mi=0, ss=0, date_text=None,
                time_text=None, datetime_text=None, local_ts=None, zone=None, paid_at=None, paid_epoch_ms=None,
                promised_on=None, slot_start_us=None)
    base.update(kw)
    return tuple(base[c.split()[0]] for c in COLS.split(", "))


def frame(spark, rows):
    return spark.createDataFrame(rows, COLS)


def test_assemble(spark):
    df = frame(spark, [rec(1, y=2099, mo=12, dd=12, hh=18, mi=18, ss=18), rec(2, y=2026, mo=2, dd=30),
                       rec(3, y=2026, mo=13, dd=1), rec(4, y=2026, mo=3, dd=8, hh=24)])
    got = {r.rec_id: tuple(r)[1:] for r in OT.assemble_order_datetimes(df).collect()}
    assert got[1] == (dt.date(2099, 12, 12), 65898000000, NTZ(2099, 12, 12, 18, 18, 18))
    assert got[2] == (None, 0, None) and got[3][0] is None
    assert got[4] == (dt.date(2026, 3, 8), None, None)


def test_calendar_and_anchors(spark):
    df = frame(spark, [rec(1, promised_on=dt.date(2019, 12, 7)), rec(2, promised_on=dt.date(2019, 12, 8)),
                       rec(3, promised_on=dt.date(2024, 2, 29)), rec(4, promised_on=dt.date(2021, 1, 31))])
    cal = {r.rec_id: tuple(r)[1:] for r in OT.order_calendar_fields(df).collect()}
    assert cal[1] == (2019, "DECEMBER", 12, 7, "SATURDAY", 341, 365, 31, False)
    anchors = {r.rec_id: tuple(r)[1:] for r in OT.promised_period_anchors(df).collect()}
    assert anchors[1] == (dt.date(2019, 12, 1), dt.date(2020, 1, 1), dt.date(2020, 1, 1), dt.date(2019, 12, 2),
                          dt.date(2019, 12, 31), dt.date(2019, 12, 1), dt.date(2019, 12, 9))
    assert anchors[2][5] == dt.date(2019, 12, 1)
    shifts = {r.rec_id: r for r in OT.shift_promised_dates(df).collect()}
    assert shifts[3].plus_1_year == dt.date(2025, 2, 28) and shifts[4].plus_1_month == dt.date(2021, 2, 28)


def test_clock_fields_and_shifts(spark):
    us = (7 * 3600 + 43 * 60 + 53) * 1_000_000 + 900_000
    df = frame(spark, [rec(1, slot_start_us=us), rec(2, slot_start_us=23 * 3600 * 1_000_000 + 1800 * 1_000_000),
                       rec(3, slot_start_us=0)])
    f = {r.rec_id: tuple(r)[1:] for r in OT.slot_clock_fields(df).collect()}
    assert f[1] == (7, 43, 53)
    s = {r.rec_id: r for r in OT.shift_slot_times(df).collect()}
    assert s[2].plus_1_hour == 1800 * 1_000_000 and s[3].minus_1_second == 86399 * 1_000_000


def test_format_and_parse(spark):
    df = frame(spark, [
        rec(1, local_ts=NTZ(2019, 10, 9, 20, 19, 22, 420000), date_text="2019-12-07", time_text="07:43:53",
            datetime_text="2019-12-07 07:43:53"),
        rec(2, local_ts=NTZ(2019, 10, 9, 0, 5, 0), date_text="2026-3-7", time_text="24:00:00",
            datetime_text="2026-02-30 10:00:00"),
        rec(3, date_text="2026-02-29", time_text="7:05:09", datetime_text="2026-03-07T10:00:00")])
    fm = {r.rec_id: r for r in OT.format_order_datetimes(df).collect()}
    assert fm[1].iso_time == "20:19:22.42" and fm[1].time_12h == "08:19:22" and fm[1].chinese_date == "2019年10月09日"
    assert fm[2].time_12h == "12:05:00" and fm[2].iso_time == "00:05:00" and fm[2].basic_date == "20191009"
    p = {r.rec_id: tuple(r)[1:] for r in OT.parse_order_datetimes(df).collect()}
    assert p[1] == (dt.date(2019, 12, 7), (7 * 3600 + 43 * 60 + 53) * 1_000_000, NTZ(2019, 12, 7, 7, 43, 53),
                    dt.date(2019, 12, 7))
    assert p[2] == (None, None, None, None) and p[3] == (None, None, None, None)


def test_epochs_and_zones(spark):
    df = frame(spark, [rec(1, local_ts=NTZ(2021, 9, 1, 10, 10, 10), zone="GMT+8",
                           paid_at=dt.datetime(2021, 9, 1, 2, 10, 10, 999000, tzinfo=UTC), paid_epoch_ms=1630462210999),
                       rec(2, local_ts=NTZ(2026, 3, 8, 2, 30), zone="America/New_York"),
                       rec(3, local_ts=NTZ(2026, 3, 8, 2, 30), zone="asia/shanghai"),
                       rec(4, local_ts=NTZ(2026, 3, 8, 2, 30), zone="+05:30"),
                       rec(5, local_ts=NTZ(2026, 3, 8, 2, 30), zone="")])
    e = {r.rec_id: r for r in OT.local_to_epoch(df).collect()}
    assert e[1].epoch_ms_plus8 == 1630462210000 and e[1].epoch_ms == 1630462210000
    z = {r.rec_id: r for r in OT.order_instant_by_row_zone(df).collect()}
    assert z[1].epoch_ms == 1630462210000
    assert z[2].epoch_ms == int(dt.datetime(2026, 3, 8, 7, 30, tzinfo=UTC).timestamp() * 1000)
    assert not z[3].zone_valid and z[3].order_instant is None and not z[5].zone_valid
    assert z[4].epoch_ms == int(dt.datetime(2026, 3, 7, 21, 0, tzinfo=UTC).timestamp() * 1000)
    c = {r.rec_id: r for r in OT.convert_paid_instants(df).collect()}
    assert c[1].paid_epoch_ms == 1630462210999 and c[1].paid_epoch_s == 1630462210
    assert int(c[1].paid_at_second.timestamp() * 1000) == 1630462210000
    assert c[1].paid_local == NTZ(2021, 9, 1, 10, 10, 10, 999000)
