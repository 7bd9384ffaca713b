import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeforge.plans import risk
from tests.support import assert_same, duck

CASES = [
    (risk.risk_training_set, risk.RISK_TRAINING_SET_SQL),
    (risk.risk_loans_per_state, risk.RISK_LOANS_PER_STATE_SQL),
    (risk.risk_category_index, risk.RISK_CATEGORY_INDEX_SQL),
    (risk.risk_numeric_impute_scale, risk.RISK_NUMERIC_IMPUTE_SCALE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, job, sql):
    path = f"{data_root}/{folder}"
    assert_same(job(spark, path), duck(path), sql)


def test_sample_split_is_stable_and_sized(spark, sf001):
    a = risk.risk_sample_split(spark, sf001)
    b = risk.seeded_split(spark.read.parquet(f"{sf001}/loan_stats.parquet").repartition(7),
                          "id").select("id", "part")
    assert a.exceptAll(b).count() == 0
    n = a.count()
    share = a.where("part = 0").count() / n
    assert abs(share - 0.025) <= 4 * math.sqrt(0.025 * 0.975 / n)


def test_feature_vectors_by_hand(spark, sf0001):
    got = risk.risk_feature_vectors(spark, sf0001).toPandas().set_index("id")
    rows = risk.with_split(risk.risk_training_set(spark, sf0001)).toPandas().set_index("id")
    train = rows[rows.split == "train"]
    blocks = []
    for c in risk.CATEGORICAL:
        counts = train[c].dropna().value_counts()
        order = sorted(counts.index, key=lambda v: (-counts[v], v.encode()))
        blocks.append(order)
    means = {c: train[c].astype(float).mean() for c in risk.NUMERIC}

    def raw(r):
        out = []
        for c, order in zip(risk.CATEGORICAL, blocks):
            out += [1.0 if r[c] == v else 0.0 for v in order]
        out += [means[c] if r[c] is None or np.isnan(r[c]) else float(r[c]) for c in risk.NUMERIC]
        return out

    want = np.array([raw(r) for _, r in rows.iterrows()])
    have = np.array([got.loc[i, "raw"] for i in rows.index])
    assert np.allclose(have, want)
    t = want[(rows.split == "train").values]
    m, s = t.mean(axis=0), t.std(axis=0, ddof=1)
    scaled = np.where(s > 0, (want - m) / np.where(s > 0, s, 1), 0.0)
    assert np.allclose(np.array([got.loc[i, "scaled"] for i in rows.index]), scaled)


def test_sql_function_agrees_with_model(spark, sf0001):
    rows = risk.with_split(risk.risk_training_set(spark, sf0001))
    model, reg = risk.train_logistic(rows.where("split = 'train'"))
    assert reg in risk.REG_PARAMS
    fn = risk.register_scoring_function(spark, model)
    loans = risk.scoring_input(spark.read.parquet(f"{sf0001}/loan_stats.parquet"))
    feats = F.struct(*[F.col(c) for c in risk.CATEGORICAL],
                     *[F.col(c).cast("double").alias(c) for c in risk.NUMERIC])
    scored = risk.score(model, loans).select(
        "p1", "prediction", F.call_function(fn + "_p1", feats).alias("sql_p1"),
        F.call_function(fn, feats).alias("pred"))
    for r in scored.collect():
        assert abs(r["p1"] - r["sql_p1"]) < 1e-9
        assert r["pred"] == str(r["prediction"])


def test_unseen_category_and_null_number_score(spark, sf0001):
    rows = risk.with_split(risk.risk_training_set(spark, sf0001))
    model, _ = risk.train_logistic(rows.where("split = 'train'"))
    # a made-up loan with a category never seen in training and no income
    odd_row = spark.createDataFrame(
        [(1, " 36 months", "CASTLE", "moon_trip", "ZZ", "Verified", "Individual",
          1000.0, None, 0.0, 3.0)],
        "id long, term string, home_ownership string, purpose string, addr_state string, "
        "verification_status string, application_type string, loan_amnt double, "
        "annual_inc double, delinq_2yrs double, total_acc double")
    p = risk.score(model, odd_row).select("p0", "p1").first()
    assert abs(p["p0"] + p["p1"] - 1.0) < 1e-9


def test_model_refresh_beats_the_floor(spark, sf001):
    summary = {(r["model"], r["split"]): r for r in risk.risk_model_refresh(spark, sf001).collect()}
    assert set(summary) == {(m, s) for m in ("logistic", "gbt") for s in ("train", "test")}
    test_rows = risk.with_split(risk.risk_training_set(spark, sf001)).where("split = 'test'").count()
    if test_rows >= 300:
        assert summary[("logistic", "test")]["auc"] >= 0.60
        assert summary[("gbt", "test")]["auc"] >= 0.60
    assert all(0.0 <= r["threshold"] <= 1.0 for r in summary.values())
