"""Decoding archives, history pages, raw envelopes and bus messages."""

import datetime as dt
import hashlib
import io
import json
import zipfile

import pytest

from tidemark.schemas import ARCHIVE_FILE, BUS_MESSAGE, FEED_ENVELOPE
from tidemark.sources import feed

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def zipped(files: dict) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in files.items():
            zf.writestr(name, text)
    return buf.getvalue()


# Times on both sides of 10**14, above which they are microseconds: 1973-03-03 09:46:40.001, and 5138-11-16 09:46:40.
CSV = "1,10.5,2.0,21.0,100000000001999,True,True\n2,10.6,1.0,10.6,100000000000000,false,True\n"


def archive_frame(spark, contents):
    rows = [(f"F{i}.zip", "X", dt.date(2026, 8, 12), T0, c) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, ARCHIVE_FILE)


def envelopes(spark, raws):
    return spark.createDataFrame([(i, T0, "v", r) for i, r in enumerate(raws)], FEED_ENVELOPE)


# Exchange messages made up for the test; keys differing only by case are distinct.
TRADE = {"e": "trade", "E": 1773231642498, "s": "AB", "t": 4000000946, "p": "24.032", "q": "13.815",
         "T": 1773231642479, "m": True, "M": True}
QUOTE = {"u": 52000011397, "s": "AB", "b": "5.8217", "B": "515.61", "a": "5.8218", "A": "58.54"}


def test_demux_and_normalise(spark):
    wrong = {k: TRADE[k] for k in TRADE if k not in ("t",)} | {"t": 12.5}
    raws = [json.dumps({"stream": "ab@trade", "data": TRADE}),
            json.dumps({"stream": "ab@trade", "data": {k: TRADE[k] for k in TRADE if k != "p"}}),
            json.dumps({"stream": "ab@trade", "data": wrong}),
            json.dumps({"stream": "ab@bookTicker", "data": QUOTE}),
            json.dumps({"stream": "ab@depth5", "data": QUOTE}),
            '{"stream":"ab@trade","data":{"t":1',
            json.dumps({"stream": "ab@trade", "data": TRADE})]
    env = envelopes(spark, raws)
    kinds = sorted((r.seq, r.kind) for r in feed.feed_demux(env).collect())
    assert kinds == [(0, "trade"), (3, "quote"), (6, "trade")]
    t = feed.normalize_trades(env).orderBy("seq").collect()
    assert [r.seq for r in t] == [0, 6]
    assert (t[0].trade_id, t[0].price, t[0].qty, t[0].event_ts, t[0].trade_ts, t[0].is_buyer_maker) == \
        (4000000946, 24.032, 13.815, 1773231642498, 1773231642479, True)
    q = feed.normalize_quotes(env).collect()
    assert len(q) == 1 and (q[0].bid, q[0].bid_qty, q[0].ask, q[0].ask_qty) == (5.8217, 515.61, 5.8218, 58.54)
    assert q[0].recv_ts == int(T0.timestamp() * 1000)
    assert sorted(r.seq for r in feed.rejected_envelopes(env).collect()) == [1, 2, 4, 5]


def bus(spark, items):
    return spark.createDataFrame([(i, T0, topic, payload) for i, (topic, payload) in enumerate(items)], BUS_MESSAGE)


def test_validation_reasons(spark):
    # Bus payloads made up for the test.
    trade = {"venue": "v", "symbol": "AB", "trade_id": 7, "price": "1.5", "qty": 2, "event_ts": 1, "trade_ts": 1,
             "is_buyer_maker": False}
    quote = {"venue": "v", "symbol": "AB", "update_id": 9, "bid": 1, "bid_qty": 1, "ask": 2, "ask_qty": 1,
             "recv_ts": 1}
    items = [("ticks/v/ab", json.dumps(trade)), ("quotes/v/ab", json.dumps(quote)), ("ticks/v/ab", "nope"),
             ("ticks/v/ab", json.dumps({k: v for k, v in trade.items() if k != "trade_id"})),
             ("quotes/v/ab", json.dumps(quote | {"update_id": None})),
             ("ticks/v/ab", json.dumps(trade | {"trade_id": "7"})),
             ("ticks/v/ab", json.dumps(trade | {"trade_id": 7.0})),
             ("ticks/v/ab", json.dumps(trade | {"price": "abc"})),
             ("quotes/v/ab", json.dumps({k: v for k, v in quote.items() if k != "venue"}))]
    got = [(r.kind, r.id, r.accepted, r.reason) for r in feed.validate_messages(bus(spark, items)).orderBy("seq").collect()]
    assert got == [("trade", 7, True, None), ("quote", 9, True, None), ("trade", None, False, "bad_json"),
                   ("trade", None, False, "missing_id"), ("quote", None, False, "missing_id"),
                   ("trade", None, False, "bad_id"), ("trade", None, False, "bad_id"),
                   ("trade", 7, False, "missing_field"), ("quote", 9, False, "missing_field")]
    assert feed.ticks_to_trades(bus(spark, items)).count() == 1
    assert feed.quarantine(bus(spark, items)).count() == 7


def test_epochs_in_microseconds_are_floored(spark):
    # A bus trade made up for the test, its time given in microseconds.
    trade = {"venue": "v", "symbol": "AB", "trade_id": 7, "price": 1, "qty": 1, "event_ts": 10**14,
             "trade_ts": 10**14 + 3999}
    r = feed.ticks_to_trades(bus(spark, [("ticks/v/ab", json.dumps(trade))])).collect()[0]
    assert (r.time.microsecond, r.eventTime.year) == (3000, 5138)
    assert r.buyerMaker is None and r.date == dt.date(1973, 3, 3)


BAD_NUMBERS = ["NaN", "Infinity", "1.5d", "0x10", "", "1,5", "1e999"]


@pytest.mark.parametrize("schema, read", [(BUS_MESSAGE, feed.ticks_to_trades), (BUS_MESSAGE, feed.ticks_to_quotes),
                                          (FEED_ENVELOPE, feed.normalize_trades), (FEED_ENVELOPE, feed.normalize_quotes)])
def test_each_message_is_parsed_once(spark, schema, read):
    plan = read(spark.createDataFrame([], schema))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("parsejson") == 1
