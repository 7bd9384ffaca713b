"""Credit-risk modelling on historical loans.

Training set: finished loans with a bad-loan label and merged verification
categories.  Rows with ``id % 5 = 0`` are held out for testing.  Two models
are trained with MLlib pipelines (so fitting and scoring stay in the JVM):

* logistic: categories indexed (with a slot for unseen values) and one-hot
  encoded, numbers mean-imputed, everything centred and scaled, elastic-net
  logistic regression with the regularisation picked by 5-fold AUC;
* boosted trees: indexed categories and imputed numbers, unscaled.

The fitted logistic pipeline is also exported as a plain SQL function over a
struct of the ten features: the pipeline is linear up to the final sigmoid, so
its parameters fold into one CASE/arith expression that Catalyst compiles.
"""

from __future__ import annotations

import json
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import (Imputer, OneHotEncoder, StandardScaler, StringIndexer,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.sources.tables import read_table, stream_path

CATEGORICAL = ("term", "home_ownership", "purpose", "addr_state", "verification_status",
               "application_type")
NUMERIC = ("loan_amnt", "annual_inc", "delinq_2yrs", "total_acc")
FINISHED = ("Default", "Charged Off", "Fully Paid")
GOOD = "Fully Paid"
TRAINING_COLUMNS = ("id", *CATEGORICAL, *NUMERIC, "bad_loan")
REG_PARAMS = (0.1, 0.02)
SAMPLE_WEIGHTS = (0.025, 0.975)
SAMPLE_SEED = 123


def clean_verification(col):
    """'Source Verified' merged into 'Verified', then surrounding spaces trimmed."""
    return F.trim(F.replace(col, F.lit("Source Verified"), F.lit("Verified")))


def training_set(loans: DataFrame, *also: str) -> DataFrame:
    """Finished loans with their label; ``also`` names further columns to keep."""
    finished = loans.where(F.col("loan_status").isin(*FINISHED))
    return finished.select(
        "id", "term", "home_ownership", "purpose", "addr_state",
        clean_verification(F.col("verification_status")).alias("verification_status"),
        "application_type", "loan_amnt", "annual_inc", "delinq_2yrs", "total_acc",
        F.when(F.col("loan_status") == GOOD, "false").otherwise("true").alias("bad_loan"), *also)


def vintage_returns(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Profit on repaid and loss on bad loans per month of issue; months not written like Nov-2016 share a NULL row.

    A loan's net is what was paid less what was lent.  It is unknown, and left out of the sums, if either is missing.
    """
    month = F.when(F.col("issue_d").rlike(r"^(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-\d{4}$"),
                   F.to_date(F.concat(F.lit("01-"), "issue_d"), "dd-MMM-yyyy"))
    bad, net = F.col("bad_loan") == "true", F.col("total_pymnt") - F.col("loan_amnt")
    return (training_set(loans, "issue_d").join(payments.select("id", "total_pymnt"), "id", "left")
            .groupBy(month.alias("issue_month"))
            .agg(F.count("*").alias("loans"), F.count_if(bad).alias("bad_loans"), F.count_if(net.isNull()).alias("unknown_net"),
                 F.coalesce(F.sum(F.when(~bad, net)), F.lit(0.0)).alias("profit"),
                 F.coalesce(F.sum(F.when(bad, net)), F.lit(0.0)).alias("loss")))


def loan_vintage_returns(spark: SparkSession, data: str) -> DataFrame:
    return vintage_returns(read_table(spark, data, "loan_stats"), read_table(spark, data, "loan_payments"))


def with_split(df: DataFrame) -> DataFrame:
    return df.withColumn("split", F.when(F.col("id") % 5 == 0, "test").otherwise("train"))


def with_label(df: DataFrame) -> DataFrame:
    return df.withColumn("label", (F.col("bad_loan") == "true").cast("double"))


def seeded_split(df: DataFrame, key: str, weights=SAMPLE_WEIGHTS, seed: int = SAMPLE_SEED,
                 name: str = "part") -> DataFrame:
    """Assigns each row a part index from a hash of (seed, key).

    Unlike ``randomSplit`` the assignment depends only on the seed and the
    key, so reruns and any partitioning give the same parts.
    """
    u = (F.xxhash64(F.lit(seed), F.col(key)).bitwiseAND(F.lit((1 << 53) - 1))
         / F.lit(float(1 << 53)))
    total = float(sum(weights))
    edges, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        edges.append(acc)
    part = F.lit(len(weights) - 1)
    for i in reversed(range(len(edges))):
        part = F.when(u < F.lit(edges[i]), F.lit(i)).otherwise(part)
    return df.withColumn(name, part.cast("int"))


# --- Feature statistics --------------------------------------------------------

def _long_categories(df: DataFrame) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value"))
                      for c in CATEGORICAL])
    return df.select(F.inline(pairs))


def category_index(train: DataFrame) -> DataFrame:
    """(feature, value, index, frequency): index 0 is the most frequent value,
    ties by ascending value; plus a NULL-value row per feature whose index is
    the number of values (the slot for unseen and NULL values)."""
    counts = (_long_categories(train).where(F.col("value").isNotNull())
              .groupBy("feature", "value").agg(F.count(F.lit(1)).alias("frequency")))
    # one partition per feature over its distinct values: a few dozen rows each
    w = F.row_number().over(Window.partitionBy("feature").orderBy(
        F.col("frequency").desc(), F.col("value").asc())) - 1
    known = counts.select("feature", "value", w.cast("int").alias("index"), "frequency")
    unseen = counts.groupBy("feature").agg(F.count(F.lit(1)).cast("int").alias("index")).select(
        "feature", F.lit(None).cast("string").alias("value"), "index",
        F.lit(None).cast("bigint").alias("frequency"))
    return known.unionByName(unseen)


def numeric_impute_scale(train: DataFrame) -> DataFrame:
    """(feature, impute_mean, mean, std) over train rows; std is the sample
    deviation after NULLs are replaced by the mean (one aggregation)."""
    aggs = []
    for c in NUMERIC:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"{c}_m"), F.var_samp(x).alias(f"{c}_v"),
                 F.count(x).alias(f"{c}_k")]
    aggs.append(F.count(F.lit(1)).alias("_n"))
    stats = train.agg(*aggs)
    rows = []
    for c in NUMERIC:
        k, v, n = F.col(f"{c}_k"), F.col(f"{c}_v"), F.col("_n")
        std = F.when(n > 1, F.sqrt(F.coalesce(v, F.lit(0.0)) * (k - 1) / (n - 1)))
        rows.append(F.struct(F.lit(c).alias("feature"), F.col(f"{c}_m").alias("impute_mean"),
                             F.col(f"{c}_m").alias("mean"), std.alias("std")))
    return stats.select(F.inline(F.array(*rows)))


# --- Pipelines -------------------------------------------------------------------

def _prepared(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c) for c in df.columns if c not in NUMERIC],
                     *[F.col(c).cast("double").alias(c) for c in NUMERIC])


def _indexer() -> StringIndexer:
    return StringIndexer(inputCols=list(CATEGORICAL), outputCols=[f"{c}_idx" for c in CATEGORICAL],
                         handleInvalid="keep", stringOrderType="frequencyDesc")


def _imputer() -> Imputer:
    return Imputer(inputCols=list(NUMERIC), outputCols=[f"{c}_imp" for c in NUMERIC],
                   strategy="mean")


def feature_stages(scaled: bool = True) -> list:
    """Indexing, one-hot encoding, imputation, assembly and (optionally) scaling.

    The indexer's extra slot (unseen or NULL values) is the encoder's dropped
    last category, so k known values give a block of width k and an unseen
    value gives all zeros.
    """
    onehot = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                           outputCols=[f"{c}_vec" for c in CATEGORICAL],
                           dropLast=True)
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in CATEGORICAL] + [f"{c}_imp" for c in NUMERIC],
        outputCol="raw_features", handleInvalid="keep")
    stages = [_indexer(), onehot, _imputer(), assembler]
    if scaled:
        stages.append(StandardScaler(inputCol="raw_features", outputCol="features",
                                     withMean=True, withStd=True))
    return stages


def feature_vectors(spark: SparkSession, training: DataFrame) -> DataFrame:
    """Model matrix: raw and standardised features with the label indexed by
    frequency (1.0 for the rarer bad_loan value, 'true' on a tie)."""
    data = with_split(_prepared(training))
    train = data.where(F.col("split") == "train")
    model = Pipeline(stages=feature_stages(True)).fit(train)
    label_idx = StringIndexer(inputCol="bad_loan", outputCol="label",
                              stringOrderType="frequencyDesc",
                              handleInvalid="keep").fit(train)
    out = label_idx.transform(model.transform(data))
    return out.select("id", "split", vector_to_array("raw_features").alias("raw"),
                      vector_to_array("features").alias("scaled"),
                      F.col("label").cast("double").alias("label"))


def logistic_estimator(folds: int = 5, seed: int = 7) -> CrossValidator:
    """Cross-validated elastic-net logistic regression over ``features``."""
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=5,
                            elasticNetParam=0.5)
    grid = ParamGridBuilder().addGrid(lr.regParam, list(REG_PARAMS)).build()
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                              metricName="areaUnderROC")
    return CrossValidator(estimator=lr, estimatorParamMaps=grid, evaluator=evaluator,
                          numFolds=folds, seed=seed, parallelism=len(REG_PARAMS))


def gbt_pipeline(max_bins: int = 52) -> Pipeline:
    assembler = VectorAssembler(
        inputCols=[f"{c}_idx" for c in CATEGORICAL] + [f"{c}_imp" for c in NUMERIC],
        outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(featuresCol="features", labelCol="label", lossType="logistic",
                        maxIter=10, maxDepth=5, maxBins=max_bins, seed=11)
    return Pipeline(stages=[_indexer(), _imputer(), assembler, gbt])


def _largest_category_count(train: DataFrame) -> int:
    row = (_long_categories(train).where(F.col("value").isNotNull())
           .groupBy("feature").agg(F.countDistinct("value").alias("n"))
           .agg(F.max("n")).first())
    return int(row[0] or 0)


def probabilities(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    p = vector_to_array("probability")
    return (scored.withColumn("p0", p[0]).withColumn("p1", p[1])
                  .withColumn("prediction", (F.col("p1") > F.lit(threshold)).cast("double")))


def train_logistic(train: DataFrame):
    """Cross-validated logistic pipeline; returns (model, chosen regParam).

    The feature stages are fitted once on all train rows and their output is
    cached; the folds then only refit the regression, instead of refitting
    indexers, imputer and scaler for every fold and setting.
    """
    data = with_label(_prepared(train)).cache()
    try:
        features = Pipeline(stages=feature_stages(True)).fit(data)
        matrix = features.transform(data).select("features", "label").cache()
        try:
            lr_model = logistic_estimator().fit(matrix).bestModel
        finally:
            matrix.unpersist()
    finally:
        data.unpersist()
    model = PipelineModel(stages=[*features.stages, lr_model])
    return model, float(lr_model.getRegParam())


def train_gbt(train: DataFrame) -> PipelineModel:
    bins = max(52, _largest_category_count(train) + 1)
    data = with_label(_prepared(train)).cache()
    try:
        return gbt_pipeline(bins).fit(data)
    finally:
        data.unpersist()


def score(model: PipelineModel, df: DataFrame, threshold: float = 0.5) -> DataFrame:
    return probabilities(model.transform(_prepared(df)), threshold)


# --- SQL function from the logistic model ------------------------------------------

def _sql_text(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def logistic_sql_expression(model: PipelineModel, arg: str = "f") -> str:
    """The fitted logistic pipeline as one SQL expression giving p1 from a
    struct ``arg`` with the ten raw feature fields."""
    indexer, _onehot, imputer, _assembler, scaler, lr = model.stages
    labels = indexer.labelsArray
    means = imputer.surrogateDF.first().asDict()
    mu = scaler.mean.toArray()
    sd = scaler.std.toArray()
    w = lr.coefficients.toArray()
    const = float(lr.intercept)
    pos = 0
    terms = []

    def coef(p: int) -> float:
        return float(w[p] / sd[p]) if sd[p] != 0 else 0.0

    for c, vals in zip(CATEGORICAL, labels):
        width = len(vals)
        for p in range(pos, pos + width):
            const -= coef(p) * float(mu[p])
        branches = " ".join(f"WHEN {_sql_text(v)} THEN {coef(pos + j)!r}"
                            for j, v in enumerate(vals))
        if branches:
            terms.append(f"CASE {arg}.{c} {branches} ELSE 0.0D END")
        pos += width
    for c in NUMERIC:
        const -= coef(pos) * float(mu[pos])
        terms.append(f"coalesce(CAST({arg}.{c} AS DOUBLE), {float(means[c])!r}D) * {coef(pos)!r}D")
        pos += 1
    z = " + ".join([f"{const!r}D", *terms])
    return f"1.0D / (1.0D + exp(-({z})))"


def register_scoring_function(spark: SparkSession, model: PipelineModel, name: str = "risk_pred",
                              threshold: float = 0.5) -> str:
    """Registers ``name(struct)`` returning the prediction as text ('1.0'/'0.0')."""
    fields = ", ".join([f"{c}: STRING" for c in CATEGORICAL] + [f"{c}: DOUBLE" for c in NUMERIC])
    p1 = logistic_sql_expression(model, "f")
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION {name}(f STRUCT<{fields}>)
                  RETURNS STRING
                  RETURN CASE WHEN {p1} > {threshold!r}D THEN '1.0' ELSE '0.0' END""")
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION {name}_p1(f STRUCT<{fields}>)
                  RETURNS DOUBLE RETURN {p1}""")
    return name


# --- Jobs -----------------------------------------------------------------------------

def _training(spark: SparkSession, data: str) -> DataFrame:
    return training_set(read_table(spark, data, "loan_stats"))


def _train_rows(spark: SparkSession, data: str) -> DataFrame:
    return with_split(_training(spark, data)).where(F.col("split") == "train")


def risk_training_set(spark, data):
    return _training(spark, data)


def risk_sample_split(spark, data):
    return seeded_split(read_table(spark, data, "loan_stats"), "id").select("id", "part")


def risk_loans_per_state(spark, data):
    return _training(spark, data).groupBy("addr_state").agg(
        F.count("annual_inc").alias("ratio"))


def risk_category_index(spark, data):
    return category_index(_train_rows(spark, data))


def risk_numeric_impute_scale(spark, data):
    return numeric_impute_scale(_train_rows(spark, data))


def risk_feature_vectors(spark, data):
    return feature_vectors(spark, _training(spark, data))


def decision_threshold(model: PipelineModel, train: DataFrame) -> float:
    """The p1 cut-off with the best balanced accuracy (Youden's J) on train
    rows, as a model threshold (prediction 1 iff p1 exceeds it)."""
    from lakeforge.operators.metrics import best_balanced_threshold
    scored = score(model, train).select(F.lit("train").alias("g"), "p1",
                                        (F.col("bad_loan") == "true").alias("bad"))
    best = best_balanced_threshold(scored, "g", "p1", "bad").first()
    if best is None or best["threshold"] is None:
        return 0.5
    # just below the chosen score, with room for rounding differences between
    # the pipeline and its SQL form
    return float(best["threshold"]) - 1e-12


def _fit_and_save(spark: SparkSession, data: str, kind: str, with_threshold: bool = False):
    """Fits a model on train rows, saves it and loads it back.

    With ``with_threshold`` the logistic model gets the decision threshold of
    ``decision_threshold`` before it is saved.
    """
    from lakeforge.session import fresh_path
    rows = with_split(_training(spark, data))
    train = rows.where(F.col("split") == "train")
    path = fresh_path(spark, f"risk_{kind}")
    params = {}
    if kind == "logistic":
        model, params["regParam"] = train_logistic(train)
        if with_threshold:
            params["threshold"] = decision_threshold(model, train)
            model.stages[-1].setThreshold(params["threshold"])
    else:
        model = train_gbt(train)
    model.write().overwrite().save(f"{path}/model")
    spark.createDataFrame([(json.dumps(params),)], "params string") \
        .write.mode("overwrite").text(f"{path}/params")
    return PipelineModel.load(f"{path}/model"), rows, path


def model_threshold(model: PipelineModel) -> float:
    return float(model.stages[-1].getThreshold())


def risk_train_logistic(spark, data):
    model, rows, _ = _fit_and_save(spark, data, "logistic")
    return score(model, rows.where(F.col("split") == "test")).select("id", "p0", "p1", "prediction")


def risk_train_gbt(spark, data):
    model, rows, _ = _fit_and_save(spark, data, "gbt")
    return score(model, rows.where(F.col("split") == "test")).select("id", "p0", "p1", "prediction")


def scoring_input(loans: DataFrame) -> DataFrame:
    return loans.withColumn("verification_status", clean_verification(F.col("verification_status")))


def risk_score_batch(spark, data):
    """Every historical loan scored by the saved logistic model; ``pred`` comes
    from the SQL function built from the same model and threshold."""
    model, _, _ = _fit_and_save(spark, data, "logistic", with_threshold=True)
    threshold = model_threshold(model)
    fn = register_scoring_function(spark, model, threshold=threshold)
    loans = scoring_input(read_table(spark, data, "loan_stats"))
    scored = score(model, loans, threshold)
    feats = F.struct(*[F.col(c) for c in CATEGORICAL],
                     *[F.col(c).cast("double").alias(c) for c in NUMERIC])
    return scored.select("id", "p0", "p1", "prediction",
                         F.call_function(fn, feats).alias("pred"))


def risk_score_stream(spark, data):
    """Historical loans scored as a stream by the saved model (appended table).

    The model sees cleaned verification categories; the stored rows keep the
    delivered value.
    """
    from lakeforge.session import fresh_path
    from lakeforge.streaming.ingest import file_stream, run_available_now
    model, _, _ = _fit_and_save(spark, data, "logistic", with_threshold=True)
    loans = read_table(spark, data, "loan_stats")
    stream = file_stream(spark, stream_path(data, "loan_stats"), "parquet", loans.schema)
    raw = stream.withColumn("_delivered_vs", F.col("verification_status"))
    scored = score(model, scoring_input(raw), model_threshold(model))
    out = scored.select(*[F.col("_delivered_vs").alias(c) if c == "verification_status"
                          else F.col(c) for c in loans.columns],
                        F.col("prediction").cast("string").alias("pred"))
    root = fresh_path(spark, "risk_scores_stream")
    run_available_now(out, f"{root}/table", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/table")


def risk_model_refresh(spark, data):
    """Whole risk job; returns auc and best-F1 threshold per model and split.

    Writes (under the work folder) the training set, both saved models (the
    logistic one with its best-F1 threshold set), the stacked ROC curves and
    the score table of every historical loan.
    """
    from lakeforge.operators.metrics import auc, best_f1_threshold, roc_bins
    from lakeforge.session import fresh_path
    root = fresh_path(spark, "risk_refresh")
    _training(spark, data).write.parquet(f"{root}/training_set")
    rows = with_split(spark.read.parquet(f"{root}/training_set"))
    train = rows.where(F.col("split") == "train")
    # The two fits are independent Spark jobs: run them side by side.
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=2) as pool:
        logistic_fit = pool.submit(train_logistic, train)
        gbt_fit = pool.submit(train_gbt, train)
        logistic, reg = logistic_fit.result()
        gbt = gbt_fit.result()
    evaluated = []
    for name, model in (("logistic", logistic), ("gbt", gbt)):
        scored = score(model, rows).select(
            F.lit(name).alias("model"), "split", "p1", (F.col("bad_loan") == "true").alias("bad"))
        evaluated.append(scored)
    stacked = evaluated[0].unionByName(evaluated[1]).withColumn(
        "group", F.concat_ws("/", "model", "split"))
    stacked.write.parquet(f"{root}/split_scores")
    stacked = spark.read.parquet(f"{root}/split_scores")
    aucs = auc(stacked, "group", "p1", "bad")
    thresholds = best_f1_threshold(stacked, "group", "p1", "bad")
    roc_bins(spark, stacked, "group", "p1", "bad").write.parquet(f"{root}/roc_curves")
    summary = aucs.join(thresholds.select("group", "threshold"), "group").select(
        F.split("group", "/")[0].alias("model"), F.split("group", "/")[1].alias("split"),
        "auc", "threshold")
    summary.write.parquet(f"{root}/summary")
    summary = spark.read.parquet(f"{root}/summary")
    best = summary.where("model = 'logistic' AND split = 'train'").select("threshold").first()
    threshold = float(best[0]) if best and best[0] is not None else 0.5
    logistic.stages[-1].setThreshold(threshold)
    logistic.write().overwrite().save(f"{root}/logistic_model")
    gbt.write().overwrite().save(f"{root}/gbt_model")
    spark.createDataFrame([(json.dumps({"regParam": reg, "threshold": threshold}),)],
                          "params string").write.text(f"{root}/logistic_params")
    saved = PipelineModel.load(f"{root}/logistic_model")
    all_loans = scoring_input(read_table(spark, data, "loan_stats"))
    score(saved, all_loans, threshold).select(
        "id", "p0", "p1", "prediction",
        F.col("prediction").cast("string").alias("pred")).write.parquet(f"{root}/scores")
    return summary


RISK_TRAINING_SET_SQL = """
SELECT id, term, home_ownership, purpose, addr_state,
       trim(replace(verification_status, 'Source Verified', 'Verified')) AS verification_status,
       application_type, loan_amnt, annual_inc, delinq_2yrs, total_acc,
       CASE WHEN loan_status = 'Fully Paid' THEN 'false' ELSE 'true' END AS bad_loan
FROM loan_stats WHERE loan_status IN ('Default', 'Charged Off', 'Fully Paid')
"""

LOAN_VINTAGE_RETURNS_SQL = f"""
WITH l AS (SELECT t.bad_loan = 'true' AS bad, p.total_pymnt - t.loan_amnt AS net,
                  CASE WHEN length(s.issue_d) = 8 THEN CAST(try_strptime(s.issue_d, '%b-%Y') AS DATE) END AS issue_month
           FROM ({RISK_TRAINING_SET_SQL}) t JOIN loan_stats s USING (id) LEFT JOIN loan_payments p USING (id))
SELECT issue_month, count(*) AS loans, count_if(bad) AS bad_loans, count_if(net IS NULL) AS unknown_net,
       coalesce(sum(net) FILTER (NOT bad), 0) AS profit, coalesce(sum(net) FILTER (bad), 0) AS loss
FROM l GROUP BY issue_month
"""

RISK_LOANS_PER_STATE_SQL = f"""
SELECT addr_state, count(annual_inc) AS ratio FROM ({RISK_TRAINING_SET_SQL}) GROUP BY addr_state
"""

TRAIN_ROWS_SQL = f"SELECT * FROM ({RISK_TRAINING_SET_SQL}) WHERE id % 5 <> 0"

RISK_CATEGORY_INDEX_SQL = f"""
WITH t AS ({TRAIN_ROWS_SQL}),
l AS (
  SELECT 'term' AS feature, term AS value FROM t UNION ALL
  SELECT 'home_ownership', home_ownership FROM t UNION ALL
  SELECT 'purpose', purpose FROM t UNION ALL
  SELECT 'addr_state', addr_state FROM t UNION ALL
  SELECT 'verification_status', verification_status FROM t UNION ALL
  SELECT 'application_type', application_type FROM t),
c AS (SELECT feature, value, count(*) AS frequency FROM l WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT feature, value,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY frequency DESC, value) - 1 AS INT) AS index,
       frequency
FROM c
UNION ALL
SELECT feature, NULL, CAST(count(*) AS INT), NULL FROM c GROUP BY feature
"""

RISK_NUMERIC_IMPUTE_SCALE_SQL = f"""
WITH t AS ({TRAIN_ROWS_SQL}),
l AS (
  SELECT 'loan_amnt' AS feature, CAST(loan_amnt AS DOUBLE) AS x FROM t UNION ALL
  SELECT 'annual_inc', annual_inc FROM t UNION ALL
  SELECT 'delinq_2yrs', delinq_2yrs FROM t UNION ALL
  SELECT 'total_acc', total_acc FROM t),
m AS (SELECT feature, avg(x) AS impute_mean FROM l GROUP BY feature)
SELECT feature, any_value(impute_mean) AS impute_mean, avg(coalesce(x, impute_mean)) AS mean,
       stddev_samp(coalesce(x, impute_mean)) AS std
FROM l JOIN m USING (feature) GROUP BY feature
"""
