import numpy as np
import pytest
from pyspark.sql import functions as F

from pumpwatch.operators import knn, stats
from pumpwatch.session import staged


def brute_force(rows, examples, ids, targets, k, classify):
    out = []
    for r in rows:
        d = [sum((r[j] - e[j]) * (r[j] - e[j]) for j in range(len(r))) for e in examples]
        order = sorted(range(len(examples)), key=lambda i: (d[i], ids[i]))[:k]
        picked = [targets[i] for i in order]
        if classify:
            counts = {}
            for p in picked:
                counts[p] = counts.get(p, 0) + 1
            top = max(counts.values())
            out.append(min(p for p, c in counts.items() if c == top))
        else:
            out.append(sum(picked) / len(picked))
    return out


@pytest.mark.parametrize("classify", [False, True])
def test_scoring_matches_brute_force_with_ties(spark, classify, monkeypatch):
    rng = np.random.default_rng(3)
    ex_rows = [(int(i), float(rng.integers(0, 3)), float(rng.integers(0, 3)), int(rng.integers(0, 4))) for i in range(40)]
    rng.shuffle(ex_rows)
    examples = spark.createDataFrame(ex_rows, "example_id long, a double, b double, label int")
    rows = [(i, "W", float(rng.integers(0, 3)), None if i % 7 == 0 else float(rng.integers(0, 3))) for i in range(60)]
    df = spark.createDataFrame(rows, "reading_id long, well string, a double, b double")
    target = "label"
    got = {r["reading_id"]: r["p"] for r in knn.predict(df, examples, ["a", "b"], target, "p", k=5, classify=classify).collect()}
    mean_b = np.mean([r[3] for r in rows if r[3] is not None])
    filled = [(r[2], r[3] if r[3] is not None else mean_b) for r in rows]
    ordered = sorted(ex_rows)
    want = brute_force(filled, [(e[1], e[2]) for e in ordered], [e[0] for e in ordered], [e[3] for e in ordered], 5, classify)
    for (rid, *_), w in zip(rows, want):
        assert got[rid] == pytest.approx(w)
    # The strategy for model tables above the broadcast limit gives the same answer.
    monkeypatch.setattr(knn, "BROADCAST_LIMIT", 16)
    monkeypatch.setattr(knn, "CELL_EXAMPLES", 8)
    monkeypatch.setattr(knn, "CELL_ROWS", 7)
    blocked = {r["reading_id"]: r["p"] for r in knn.predict(df, examples, ["a", "b"], target, "p", k=5, classify=classify).collect()}
    assert blocked.keys() == got.keys()
    for rid in got:
        assert blocked[rid] == pytest.approx(got[rid])


def test_cells_hold_the_exact_neighbours_and_few_are_visited(spark, monkeypatch):
    rng = np.random.default_rng(11)
    places = np.round(rng.normal(0, [9, 3, 1], (3000, 3)), 1)
    places[:900] = places[0]  # a third of the examples are copies
    points = np.vstack([np.round(rng.normal(0, [9, 3, 1], (300, 3)), 1), np.repeat(places[:1], 150, axis=0), [[1e7, 0, 0]]])
    examples = spark.createDataFrame([(i, *map(float, p), i % 7, float(-i)) for i, p in enumerate(places)], "example_id long, a double, b double, c double, t int, u double")
    rows = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(points)], "reading_id long, a double, b double, c double")
    monkeypatch.setattr(knn, "CELL_EXAMPLES", 100)
    monkeypatch.setattr(knn, "CELL_ROWS", 40)
    visits = []
    search = knn._search
    monkeypatch.setattr(knn, "_search", lambda some, *rest: visits.append(some.count()) or search(some, *rest))
    model = knn.Model(examples, ["a", "b", "c"], ("t", "u"), "p")
    found = knn.nearest_in_cells(rows, model).withColumn("p", knn.neighbours_estimate("neighbours", model)).collect()
    want = np.argsort(knn.squared_distances(points, places), axis=1, kind="stable")[:, :5]
    assert {r["reading_id"]: [n["id"] for n in r["neighbours"]] for r in found} == dict(enumerate(want.tolist()))
    assert all(r["p"] == pytest.approx([np.mean(want[r["reading_id"]] % 7), -np.mean(want[r["reading_id"]])]) for r in found)
    assert visits[0] == len(points) and visits[1] < 6 * len(points)  # of 32 cells


def test_input_columns_are_returned_unchanged(spark):
    examples = spark.createDataFrame([(1, 0.0, 1.0), (2, 1.0, 3.0)], "example_id long, a double, t double")
    df = spark.createDataFrame([(1, "W", None), (2, "W", 1.0)], "reading_id long, well string, a double")
    out = {r["reading_id"]: r for r in knn.predict(df, examples, ["a"], "t", "p", k=1).collect()}
    assert out[1]["a"] is None
    assert out[1]["p"] == 3.0


@pytest.mark.parametrize("limit", [1_000_000, 1])
def test_only_measured_rows_are_estimated(spark, monkeypatch, limit):
    monkeypatch.setattr(knn, "BROADCAST_LIMIT", limit)
    examples = spark.createDataFrame([(1, 0.0, 1.0), (2, 5.0, 3.0)], "example_id long, a double, t double")
    # Row 3 has no input: it takes the mean of the well, to which row 2 belongs although it is not estimated.
    df = spark.createDataFrame([(1, "W", 0.0, 7.0), (2, "W", 8.0, None), (3, "W", None, 7.0)], "reading_id long, well string, a double, t double")
    model = knn.Model(examples, ["a"], "t", "p", k=1, measured="t")
    assert {r["reading_id"]: r["p"] for r in knn.predict_all(df, [model]).collect()} == {1: 1.0, 2: None, 3: 3.0}


def test_errors_are_taken_from_estimates_of_measured_readings(spark, small_tables, monkeypatch):
    from pumpwatch.plans import models

    used = []
    predict_all = knn.predict_all
    monkeypatch.setattr(knn, "predict_all", lambda rows, some: used.extend(some) or predict_all(rows, some))
    models.model_error_by_well(spark, small_tables)
    assert [m.measured for m in used] == ["discharge_pressure", "rate"]


def test_k_smallest_ties_to_smaller_position():
    d = np.array([[1.0, 0.0, 1.0, 1.0, 0.0]])
    assert knn.k_smallest(d, 3).tolist() == [[1, 4, 0]]


def test_model_table_round_trip(spark, small_tables):
    from pumpwatch.plans import models
    from pumpwatch.sources.tables import model_examples

    examples = models.build_model_examples(spark, small_tables)
    root = examples.inputFiles()[0].split("/examples/")[0]
    table, order, k = model_examples(spark, root, "discharge_pressure")
    assert order == ["amps", "intake_pressure", "intake_temp", "motor_temp", "vibration"] and k == 5
    assert table.count() == examples.where("model = 'discharge_pressure'").count()
    rows = spark.createDataFrame([(1, "W", 40.0, 300.0, 150.0, 180.0, 0.5)], "reading_id long, well string, amps double, intake_pressure double, intake_temp double, motor_temp double, vibration double")
    assert knn.predict(rows, table, order, "target", "p", k=k).first()["p"] is not None


def test_long_example_lists_give_the_same_neighbours():
    rng = np.random.default_rng(5)
    examples = np.round(rng.normal(0, [50, 1, 5], (20_000, 3)), 1)  # rounding makes ties
    rows = np.vstack([np.round(rng.normal(0, [60, 2, 5], (70, 3)), 1), [[1e6, 0, 0], [np.nan, 0, 0]]])
    idx, d = knn.nearest(rows, examples, 5)
    every = knn.squared_distances(rows, examples)
    want = np.argsort(every, axis=1, kind="stable")[:, :5]
    assert idx[:-1].tolist() == want[:-1].tolist()
    assert d[:-1].tolist() == np.take_along_axis(every, want, axis=1)[:-1].tolist()


@pytest.mark.parametrize("visits", [1_000_000, 300])
def test_tree_finds_the_exact_neighbours_and_visits_few_leaves(monkeypatch, visits):
    rng = np.random.default_rng(7)
    examples = np.round(rng.normal(0, [50, 9, 5, 1], (30_000, 4)), 1)
    examples[::3] = examples[0]  # a third are copies
    rows = np.vstack([np.round(rng.normal(0, [60, 9, 5, 2], (400, 4)), 1), examples[:50], [[0, 0, 0, 1e9], [1e200, 0, 0, 0], [0, np.inf, 0, 0]]])
    compared = []
    distances = knn.Tree._distances
    monkeypatch.setattr(knn.Tree, "_distances", lambda *args: compared.append(distances(*args)) or compared[-1])
    monkeypatch.setattr(knn, "MOST_VISITS", visits)
    with np.errstate(all="ignore"):
        idx, d = knn.nearest(rows, examples, 5)
        every = knn.squared_distances(rows[:-1], examples)
    want = np.argsort(every, axis=1, kind="stable")[:, :5]
    assert idx[:-1].tolist() == want.tolist()
    assert d[:-1].tolist() == np.take_along_axis(every, want, axis=1).tolist()
    if visits > 300:
        assert sum(c.size for c in compared) < len(rows) * len(examples) / 20


@pytest.mark.parametrize("limit", [1_000_000, 1])
def test_scoring_failures_raise_or_give_zeros(spark, monkeypatch, limit):
    def broken(*_):
        raise ArithmeticError("made to fail")

    monkeypatch.setattr(knn, "BROADCAST_LIMIT", limit)
    monkeypatch.setattr(knn, "squared_distances", broken)
    examples = spark.createDataFrame([(1, 0.0, 1.0), (2, 1.0, 3.0)], "example_id long, a double, t double")
    df = spark.createDataFrame([(1, "W", 1.0)], "reading_id long, well string, a double")
    assert [r["p"] for r in knn.predict(df, examples, ["a"], "t", "p", k=1, on_error="zero").collect()] == [0.0]
    with pytest.raises(Exception, match="made to fail"):
        knn.predict(df, examples, ["a"], "t", "p", k=1).collect()


def test_two_models_are_scored_in_one_pass(spark, small_tables):
    from pumpwatch.plans import models

    plan = models.actual_vs_predicted(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "MapInPandas" not in plan


def test_rows_stay_in_place_when_gaps_take_values_of_their_well(spark):
    value = F.when(F.col("id") % 7 != 0, F.rand(1)).alias("a")
    rows = staged(spark.range(50_000).select(F.concat(F.lit("W"), F.col("id") % 3).alias("well"), value), "rows")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50000")  # less than the rows take, more than a table of wells
    try:
        filled = [knn.impute_by_well(rows, ["a"]), stats.fill_with_well_mean(rows, ["a"]), stats.fill_absent(rows, {"a": 0.0})]
        plans = [df._jdf.queryExecution().executedPlan().toString() for df in filled]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert all("Exchange hashpartitioning" not in plan for plan in plans)
    assert [df.where("a IS NULL").count() for df in filled] == [0, 0, rows.where("a IS NULL").count()]
