"""Drops, running listings and rule words against brute force on rows built here. All values are made up."""

import datetime
import random
import statistics

from consultlake.operators.rule_words import rule_word_candidates
from consultlake.operators.trends import running_at_once, sudden_drops
from consultlake.plans.presets import DEFAULT_AGENCY
from tests.helpers import T0, bag

DAY = datetime.timedelta(days=1)


def test_drops_match_medians_of_earlier_runs(spark):
    rng = random.Random(4)
    counts = [(run, T0 + DAY * (run // 2), portal, rng.choice([0, 1, 3, 40, 41, 55, 60, 60, 100]))
              for portal in (1, 2, 3) for run in range(60)]
    want = []
    for run, start, portal, rows in counts:
        past = [n for r, s, p, n in counts if p == portal and n and (s, r) < (start, run)]
        if past:
            usual = statistics.median(past)
            spread = statistics.median(abs(n - usual) for n in past)
            if rows < usual / 2 and usual - rows > 3 * spread:
                want.append((run, portal, rows, usual, spread))
    got = sudden_drops(spark.createDataFrame(counts, "run_id long, started_at timestamp, portal_id long, rows long"))
    assert want and bag(got.collect()) == bag(want)
    assert sudden_drops(got.selectExpr("run_id", "timestamp'2026-01-01' started_at", "portal_id", "rows").limit(0)).count() == 0


def test_running_listings_match_a_count_of_each_day(spark):
    rng, first = random.Random(5), datetime.date(2026, 1, 1)
    rows = [(agency, first + DAY * rng.randrange(60), first + DAY * rng.randrange(70)) for agency in ("A", "a ", "") for _ in range(9)]
    rows += [("A", None, first), ("A", first, None), ("end", first, first), ("end", first + DAY, first + DAY)]
    want = []
    for agency in {r[0] for r in rows}:
        runs = lambda day: sum(a == agency and None not in (b, e) and b <= day <= e for a, b, e in rows)
        start, last = first, 0
        for day in (first + DAY * i for i in range(80)):
            if runs(day) != last:
                want += [(agency, start, day - DAY, last)] if last else []
                start, last = day, runs(day)
    got = running_at_once(spark.createDataFrame(rows, "agency string, publishdate date, expirydate date"))
    assert bag(got.collect()) == bag(want) and ("end", first, first + DAY, 1) in want


def test_rule_words_match_every_pair(spark):
    rng = random.Random(6)
    parts = ["Bus", "bus lane", "x", "é", "Éa", " roads ", "main roads", "", "a.b", "50%", "lane", "\U0001f600k", "ro"]
    rows = [(",".join(rng.choices(parts, k=rng.randrange(4))), rng.choice([DEFAULT_AGENCY, "B", "C", "D"])) for _ in range(80)]
    rows += [("only", DEFAULT_AGENCY), ("z" * 20_000 + ",Bus", "B"), (None, "B"), ("never seen", "B")]
    words = {w.strip(" ") for t, a in rows if t and a == DEFAULT_AGENCY for w in t.lower().split(",")} - {""}
    want = []
    for word in words:
        have = [a for t, a in rows if t and word in t.lower()]
        others = [a for a in have if a != DEFAULT_AGENCY]
        top = min(((-others.count(a), a) for a in others), default=(0, None))
        want.append((word, len(have) - len(others), len(others), top[1], -top[0]))
    got = rule_word_candidates(spark.createDataFrame(rows, "tags string, agency string"))
    assert bag(got.collect()) == bag(want) and ("only", 1, 0, None, 0) in want


def test_rule_words_are_not_gathered_on_one_machine(spark, scratch_dir):
    rows = [("Coastal,Reserve", "Government of Western Australia"), ("coastal path", "METRONET")]
    spark.createDataFrame(rows, "tags string, agency string").write.parquet(f"{scratch_dir}/tags")
    found = rule_word_candidates(spark.read.parquet(f"{scratch_dir}/tags"))
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, found.collect())) == [("coastal", 1, 1, "METRONET", 1), ("reserve", 1, 0, None, 0)]
