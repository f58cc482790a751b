"""Sessions of events that arrive in any order, over restarts."""

import random
from datetime import datetime, timedelta

from regiolens.streaming.sessions import EVENTS, ingest_events, read_sessions

START = datetime(2024, 3, 9, 22)
PAUSE = timedelta(hours=6)


def expected(events):
    result = set()
    for user in {e[2] for e in events if e[2] is not None}:
        own = sorted((e[1], e[0]) for e in events if e[2] == user and e[1] is not None)
        runs = []
        for ts, event in own:
            if runs and ts - runs[-1][-1][0] <= PAUSE:
                runs[-1].append((ts, event))
            else:
                runs.append([(ts, event)])
        result |= {(user, run[0][0], run[-1][0], len({e for _, e in run})) for run in runs}
    return result


def land(spark, events, folder):
    spark.createDataFrame(events, EVENTS).coalesce(1).write.mode("append").parquet(folder)


def stream(spark, scratch):
    ingest_events(spark, f"{scratch}/landing", f"{scratch}/parts", f"{scratch}/checkpoint", files_per_trigger=1).awaitTermination()
    return {tuple(r) for r in read_sessions(spark, f"{scratch}/parts").collect()}


def test_late_events_and_restarts(spark, scratch):
    picks = random.Random(1)
    events = [(n, START + timedelta(hours=picks.expovariate(0.01) % 400, minutes=picks.randint(0, 59)), picks.randint(1, 6)) for n in range(400)]
    # Exactly the pause apart, a little more, an event delivered again at another time, and rows that belong to no session.
    events += [(900, START, 50), (901, START + PAUSE, 50), (902, START + 2 * PAUSE + timedelta(microseconds=1), 50)]
    events += [(903, START, 51), (903, START + timedelta(hours=5), 51), (904, None, 51), (905, START, None), events[0]]
    picks.shuffle(events)
    land(spark, events[:150], f"{scratch}/landing")
    assert stream(spark, scratch) == expected(events[:150])
    land(spark, events[150:300], f"{scratch}/landing")
    land(spark, events[300:], f"{scratch}/landing")
    assert stream(spark, scratch) == expected(events)
    # Nothing new, and a delivery that repeats everything.
    assert stream(spark, scratch) == expected(events)
    land(spark, events, f"{scratch}/landing")
    assert stream(spark, scratch) == expected(events)


def test_no_events(spark, scratch):
    assert read_sessions(spark, f"{scratch}/parts").collect() == []
    land(spark, [], f"{scratch}/landing")
    assert stream(spark, scratch) == set()


def test_a_late_event_joins_two_sessions(spark, scratch):
    hours = [timedelta(hours=n) for n in (0, 10, 5)]
    land(spark, [(n, START + h, 1) for n, h in enumerate(hours[:2])], f"{scratch}/landing")
    assert len(stream(spark, scratch)) == 2
    land(spark, [(2, START + hours[2], 1)], f"{scratch}/landing")
    assert stream(spark, scratch) == {(1, START, START + hours[1], 3)}
