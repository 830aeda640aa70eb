"""Rule mining against a brute-force count on small hand-made baskets."""

from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from roadmart.operators import mining


def brute_force(baskets, min_count):
    sets = [frozenset(b) for b in baskets]
    items = sorted(set().union(*sets))
    freq = {}
    for k in range(1, len(items) + 1):
        found = False
        for combo in combinations(items, k):
            c = sum(1 for s in sets if set(combo) <= s)
            if c >= min_count:
                freq[frozenset(combo)] = c
                found = True
        if not found:
            break
    n = len(sets)
    rules = {}
    for itemset, f in freq.items():
        if len(itemset) < 2:
            continue
        for c in itemset:
            a = itemset - {c}
            conf = f / freq[a]
            lift = conf / (freq[frozenset([c])] / n)
            if lift >= 1.0:
                rules[(tuple(sorted(a)), c)] = (f / n, conf, lift)
    return freq, rules


BASKETS = [
    ["road_user=Pedestrian", "time_of_day=Night", "gender=Male"],
    ["road_user=Pedestrian", "time_of_day=Night", "gender=Female"],
    ["road_user=Driver", "time_of_day=Day", "gender=Male"],
    ["road_user=Driver", "time_of_day=Day", "gender=Male"],
    ["road_user=Pedestrian", "time_of_day=Night", "gender=Male", "state=NSW"],
    ["road_user=Driver", "time_of_day=Night", "gender=Male", "state=NSW"],
    ["road_user=Passenger", "time_of_day=Day", "gender=Female", "state=Vic"],
    ["road_user=Driver", "time_of_day=Day", "gender=Male", "state=Vic"],
]


@pytest.fixture(scope="module")
def baskets(spark):
    # Baskets are made up for the test.
    rows = [(i, sorted(b)) for i, b in enumerate(BASKETS)]
    return spark.createDataFrame(rows, "fact_person_fatality_id bigint, items array<string>")


def test_itemsets_and_rules_match_brute_force(spark, baskets):
    support = Fraction(1, 4)
    freq, rules = brute_force(BASKETS, mining.min_count(len(BASKETS), support))
    got = {frozenset(r["items"]): r["freq"] for r in mining.frequent_itemsets(baskets, support).collect()}
    assert got == freq
    got_rules = {(tuple(r["antecedent"]), r["consequent"]): (r["support"], r["confidence"], r["lift"])
                 for r in mining.association_rules(baskets, support).collect()}
    assert got_rules.keys() == rules.keys()
    for k, v in rules.items():
        assert got_rules[k] == pytest.approx(v, rel=1e-12)


def test_exact_threshold_counts_as_frequent(spark):
    rows = [(i, ["a=1", "b=1"] if i < 7 else ["b=1"]) for i in range(100)]
    df = spark.createDataFrame(rows, "fact_person_fatality_id bigint, items array<string>")
    got = {tuple(r["items"]): r["freq"] for r in mining.frequent_itemsets(df, Fraction(7, 100)).collect()}
    assert got[("a=1",)] == 7 and got[("a=1", "b=1")] == 7
    assert mining.min_count(100, 0.07) == 7


def test_targeted_top_rules_are_ranked(spark, baskets):
    top = mining.targeted_rules(baskets, k=3).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    assert all(r["consequent"].startswith("road_user=") and r["confidence"] >= 0.6 for r in top)
    lifts = [r["lift"] for r in top]
    assert lifts == sorted(lifts, reverse=True)


def test_export_formats_and_deduplicates(spark):
    rows = [
        ("a", 1, ["x=1", "a=2"], "road_user=Pedestrian", 0.1234, 0.71, 5.0),
        ("b", 1, ["a=2", "x=1"], "road_user=Pedestrian", 0.1234, 0.71, 5.0),
        ("b", 2, ["y=1"], "road_user=Driver", 0.2, 0.6005, 1.0005),
    ]
    df = spark.createDataFrame(rows, "combo string, rank int, antecedent array<string>, consequent string, "
                                     "support double, confidence double, lift double")
    out = mining.export_rules(df, 50).orderBy("rank").collect()
    assert [(r["antecedents"], r["consequents"]) for r in out] == [
        ("{a=2, x=1}", "{road_user=Pedestrian}"), ("{y=1}", "{road_user=Driver}")]
    assert out[0]["support"] == 0.123 and out[1]["confidence"] == 0.6 and out[1]["lift"] == 1.0


def test_baskets_skip_nulls_and_render_booleans(spark):
    df = spark.createDataFrame([(1, "Male", True, 60), (2, None, False, None)],
                               "fact_person_fatality_id bigint, gender string, easter_period boolean, speed_limit int")
    got = {r["fact_person_fatality_id"]: r["items"] for r in
           mining.build_baskets(df, ["gender", "easter_period", "speed_limit"]).collect()}
    assert got == {1: ["easter_period=True", "gender=Male", "speed_limit=60"], 2: ["easter_period=False"]}


def test_selections_are_twelve(spark):
    sels = mining.all_selections()
    assert len(sels) == 12 and sels[0][0] == "limit_easter_bus"
    assert mining.select_features("limit", "nope", "bus")[-1] == "bus_involvement"


def test_rules_by_group_equal_rules_of_each_group(spark):
    rows = [(i, sorted(b + [f"state={'NSW' if i % 2 else 'Vic'}"])) for i, b in enumerate(BASKETS * 3)]
    df = spark.createDataFrame(rows, "fact_person_fatality_id bigint, items array<string>")
    by_group = mining.rules_by_group(df, "state=", k=5).collect()
    for state in ("NSW", "Vic"):
        part = [r for r in by_group if r["group"] == state]
        alone = spark.createDataFrame(
            [(i, [x for x in items if not x.startswith("state=")]) for i, items in rows if f"state={state}" in items],
            "fact_person_fatality_id bigint, items array<string>")
        expected = mining.targeted_rules(alone, k=5).collect()
        assert [(r["rank"], r["antecedent"], r["consequent"]) for r in part] == [
            (r["rank"], r["antecedent"], r["consequent"]) for r in expected]


def test_sweep_from_one_fit_equals_separate_fits(spark):
    import random

    rng = random.Random(11)
    rows = []
    for i in range(400):
        # Made-up baskets with two option columns per group.
        night = rng.random() < 0.5
        user = "Pedestrian" if (night and rng.random() < 0.8) else "Driver"
        rows.append((i, sorted([
            f"road_user={user}", f"time_of_day={'Night' if night else 'Day'}",
            f"speed_limit={rng.choice(['50', '60'])}", f"speed_category={rng.choice(['Low', 'Medium'])}",
            f"easter_period={rng.choice(['False', 'False', 'True'])}", f"christmas_period={rng.choice(['False', 'True'])}",
        ])))
    df = spark.createDataFrame(rows, "fact_person_fatality_id bigint, items array<string>")
    selections = [
        ("a", ["road_user", "time_of_day", "speed_limit", "easter_period"]),
        ("b", ["road_user", "time_of_day", "speed_category", "christmas_period"]),
    ]
    swept = mining.rule_sweep(df, selections, k=20).collect()
    for combo, cols in selections:
        alone = df.select(mining.keep_columns(F.col("items"), cols).alias("items"))
        expected = [tuple(r) for r in mining.targeted_rules(alone, 20, n=400).collect()]
        got = [tuple(r)[1:] for r in swept if r["combo"] == combo]
        assert sorted(got) == sorted(expected)


def test_mining_works_on_different_baskets_not_on_their_copies(spark, monkeypatch):
    # Baskets are made up for the test: four different ones, a thousand copies of each.
    df = spark.range(4000).selectExpr("id fact_person_fatality_id", "array(concat('a=', id % 2), concat('b=', id % 4)) items")
    seen = []
    mined = mining._mined
    monkeypatch.setattr(mining, "_mined", lambda counted, n, support: seen.append(counted.count()) or mined(counted, n, support))
    got = {tuple(r["items"]): r["freq"] for r in mining.frequent_itemsets(df, Fraction(1, 4)).collect()}
    assert seen == [4]
    assert got == {("a=0",): 2000, ("a=1",): 2000, **{(f"b={i}",): 1000 for i in range(4)},
                   **{(f"a={i % 2}", f"b={i}"): 1000 for i in range(4)}}


def test_groups_are_mined_from_one_count_of_the_baskets(spark, monkeypatch):
    # Baskets are made up for the test.
    df = spark.range(600).selectExpr(
        "id fact_person_fatality_id", "array('road_user=Driver', concat('state=', id % 3), concat('t=', id % 2)) items")
    calls = []
    count = mining.counted_baskets
    monkeypatch.setattr(mining, "counted_baskets", lambda *a: calls.append(a) or count(*a))
    got = mining.rules_by_group(df, "state=", k=5).collect()
    assert len(calls) == 1 and {r["group"] for r in got} == {"0", "1", "2"}
