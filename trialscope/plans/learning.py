"""Learned predictions over the registry with Spark ML.

* ``impute_study_type`` predicts the study type of trials whose type is blank
  or missing from their text fields.  Features are hashed, field-prefixed word
  tokens; the model is a multinomial logistic regression (L-BFGS, one
  distributed aggregation per iteration).  Discriminative weights matter here:
  blank designs are common to several types, which a Naive Bayes prior
  misattributes.  A fixed 10% of known-type trials (chosen by a hash of
  the study id) is held out of training to measure accuracy.
* ``classify_pharma_sponsor`` learns, per distinct sponsor name, whether it
  looks like a company: names equal to a listed parent company are positives.
  Features are hashed character trigrams and words of the folded name, the
  share of the sponsor's trials funded by industry, and whether the name
  contains a listed parent name.  Listed names are rare, so both classes are
  weighted to equal total weight.  Sponsors the model rates as companies but
  that are not listed are flagged for review (unlisted or misspelled
  companies).
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialscope.operators.lookup import containing_pairs
from trialscope.plans.current import fold_name

# The three study types the imputation model predicts, by label index.
STUDY_TYPES = ("INTERVENTIONAL", "OBSERVATIONAL", "EXPANDED_ACCESS")
TEXT_FIELDS = {"title": "t", "conditions": "c", "interventions": "i", "design": "d"}
WHOLE_FIELDS = {"sponsor": "s", "funder_type": "f"}
HOLDOUT_BUCKETS = 10
FEATURES = 1 << 16


def holdout(study_id: Column) -> Column:
    """True for the fixed 10% of study ids kept out of training."""
    return F.pmod(F.xxhash64(F.coalesce(study_id, F.lit(""))), F.lit(HOLDOUT_BUCKETS)) == 0


def _word_tokens(text: Column, prefix: str) -> Column:
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), "[^\\p{L}\\p{N}_]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.concat(F.lit(prefix + ":"), w))


def trial_tokens(trials: DataFrame) -> Column:
    parts = [_word_tokens(F.col(c), p) for c, p in TEXT_FIELDS.items()]
    parts += [F.array(F.concat(F.lit(p + "="), F.coalesce(F.col(c), F.lit("")))) for c, p in WHOLE_FIELDS.items()]
    return F.concat(*parts)


def _type_label(study_type: Column) -> Column:
    label = None
    for i, name in enumerate(STUDY_TYPES):
        label = (F.when(study_type == name, F.lit(float(i))) if label is None
                 else label.when(study_type == name, F.lit(float(i))))
    return label


def _type_name(prediction: Column) -> Column:
    return F.element_at(F.array(*[F.lit(t) for t in STUDY_TYPES]), prediction.cast("int") + 1)


#: Labelled trials that the study-type model is fitted on at most: its weights need no more.
TRAINING_ROWS = 500_000


def type_model_frames(trials: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(training rows, held-out known-type rows, rows to impute), each with ``tokens``."""
    prepared = trials.select("file_name", "line_no", "study_id", "study_type",
                             trial_tokens(trials).alias("tokens"),
                             _type_label(F.col("study_type")).alias("label"))
    known = prepared.where(F.col("label").isNotNull())
    train = known.where(~holdout(F.col("study_id")))
    held = known.where(holdout(F.col("study_id")))
    unknown = prepared.where(F.col("study_type").isNull() | (F.col("study_type") == ""))
    return train, held, unknown


def fit_type_model(train: DataFrame, rows: int = TRAINING_ROWS):
    """Fit to at most about ``rows`` of the training rows, chosen by a hash of their place."""
    every = -(-train.count() // rows) or 1
    train = train.where(F.pmod(F.xxhash64("file_name", "line_no"), F.lit(every)) == 0)
    pipeline = Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=FEATURES),
        LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                           maxIter=20, regParam=0.001),
    ])
    return pipeline.fit(train)


def type_model(trials: DataFrame, model_dir: str | None = None):
    """The study-type model: loaded from ``model_dir`` when saved there, else trained.

    A newly trained model is saved to ``model_dir`` when given; an existing
    model is never overwritten, so scoring new exports reuses one training.
    """
    if model_dir:
        try:
            return PipelineModel.load(model_dir)
        except (AnalysisException, Py4JJavaError) as error:
            if not any(words in str(error) for words in ("PATH_NOT_FOUND", "Input path does not exist")):
                raise
    train, _, _ = type_model_frames(trials)
    model = fit_type_model(train)
    if model_dir:
        model.write().save(model_dir)
    return model


def impute_study_type(trials: DataFrame, model_dir: str | None = None) -> DataFrame:
    """Predicted study type for every trial whose type is blank or missing."""
    _, _, unknown = type_model_frames(trials)
    model = type_model(trials, model_dir)
    return model.transform(unknown).select(
        "file_name", "line_no", "study_id", _type_name(F.col("prediction")).alias("predicted_type"))


def study_type_holdout_accuracy(trials: DataFrame) -> DataFrame:
    """Accuracy of the imputation model on the held-out known-type trials."""
    train, held, _ = type_model_frames(trials)
    scored = fit_type_model(train).transform(held)
    return scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
                      F.count(F.lit(1)).alias("n"))


def _name_tokens(name: Column) -> Column:
    folded = fold_name(name)
    words = F.transform(F.filter(F.split(folded, "[^\\p{L}\\p{N}]+"), lambda w: w != ""),
                        lambda w: F.concat(F.lit("w:"), w))
    return words, F.split(F.concat(F.lit("^"), folded, F.lit("$")), "")


def sponsor_features(trials: DataFrame, parents: DataFrame) -> DataFrame:
    """One row per distinct non-blank sponsor: counts, industry share and label."""
    named = trials.where(F.col("sponsor").isNotNull() & (F.col("sponsor") != ""))
    per_sponsor = named.groupBy("sponsor").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.coalesce(F.col("funder_type"), F.lit("")) == "INDUSTRY").cast("double")).alias("industry_share"))
    listed = (parents.select(F.col("parent_company").alias("_p")).where(F.col("_p").isNotNull()).distinct()
              .withColumn("listed", F.lit(True)))
    labelled = per_sponsor.join(listed, per_sponsor["sponsor"] == listed["_p"], "left").select(
        "sponsor", "n", "industry_share", F.coalesce("listed", F.lit(False)).alias("listed"))
    pairs = containing_pairs(per_sponsor, "sponsor", parents, "parent_company")
    contains_other = (pairs.where(F.col("value") != F.col("name")).select(F.col("value").alias("_v")).distinct()
                      .withColumn("_c", F.lit(1.0)))
    labelled = labelled.join(contains_other, labelled["sponsor"] == contains_other["_v"], "left").select(
        "sponsor", "n", "industry_share", "listed", F.coalesce("_c", F.lit(0.0)).alias("contains_listed_name"))
    words, chars = _name_tokens(F.col("sponsor"))
    return labelled.select("*", words.alias("words"), chars.alias("chars"),
                           F.col("listed").cast("double").alias("label"))


def balanced_weights(data: DataFrame) -> DataFrame:
    """Add ``weight`` so that both classes carry the same total weight."""
    counts = data.agg(F.count(F.lit(1)).alias("all"), F.count_if(F.col("listed")).alias("pos")).first()
    positives = max(counts["pos"], 1)
    negatives = max(counts["all"] - counts["pos"], 1)
    total = counts["all"]
    return data.withColumn("weight", F.when(F.col("listed"), F.lit(total / (2.0 * positives)))
                           .otherwise(F.lit(total / (2.0 * negatives))))


def classify_pharma_sponsor(trials: DataFrame, parents: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per sponsor: listed flag, learned company probability and a review flag."""
    data = balanced_weights(sponsor_features(trials, parents))
    pipeline = Pipeline(stages=[
        NGram(n=3, inputCol="chars", outputCol="trigrams"),
        HashingTF(inputCol="trigrams", outputCol="gram_features", numFeatures=1 << 12),
        HashingTF(inputCol="words", outputCol="word_features", numFeatures=1 << 12),
        VectorAssembler(inputCols=["gram_features", "word_features", "industry_share", "contains_listed_name"],
                        outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=20,
                           regParam=0.01),
    ])
    model = pipeline.fit(data)
    scored = model.transform(data).withColumn(
        "company_probability", vector_to_array(F.col("probability"))[1])
    return scored.select(
        "sponsor", "n", "listed", "industry_share", "contains_listed_name", "company_probability",
        ((F.col("company_probability") >= threshold) & ~F.col("listed")).alias("flagged"))
