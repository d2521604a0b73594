"""Models that enrich charity profiles: primary cause, rating, page yield and mission theme.

All supervised jobs use the same split. Rows without a label are ``unlabelled``, keys ending in 0
or 5 are held out as ``test``, and the model is fitted only on the remaining ``train`` rows. It is
saved in ``output_dir`` as ``cause_model``, ``rating_model`` or ``yield_model``, alongside its
test-set ``*_metrics``. A later run with ``train=False`` scores with the saved model.
"""

import string

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almoner.functions.clustering import cluster_by_tfidf
from almoner.functions.skew import N_SALTS, broadcast_limit, fits_broadcast
from almoner.schemas import BASE_URL, NO_GROUP, PAGE_PATH
from almoner.workspace import ensure_checkpoint_dir, new_work_dir

NUMERIC_FEATURES = (
    "log_size",
    "log_assets",
    "ruling_decade",
    "no_income",
    "no_size",
    "no_ruling",
)

# Known values of the registry's categorical columns, used for one-hot encoding.
CATEGORICAL_FEATURES = {
    "sector": tuple(string.ascii_uppercase),
    "subsection": tuple(f"{code:02d}" for code in range(100)),
    "in_group": ("false", "true"),
}


def predict_causes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train: bool = True,
    table: str | None = None,
) -> DataFrame:
    """Predict the primary cause of each keyed profile with a mission, using its name and mission.

    The ``label`` is the profile's first listed cause. Complement Naive Bayes is used because it
    trains in a single pass and is robust to class imbalance (Rennie et al., "Tackling the Poor
    Assumptions of Naive Bayes Text Classifiers", 2003). The model is stored as a table with one
    row per observed (cause, term) pair, so it scales to any number of causes.
    """
    output_dir = output_dir or new_work_dir(spark, "causes")
    ensure_checkpoint_dir(spark)
    charities = (
        spark.table(table)
        if table
        else spark.read.parquet(f"{data_dir}/charities.parquet")
    )

    # Prefix name tokens so that they are separate features from mission tokens.
    name_tokens = _tokenize(F.coalesce("name", F.lit("")))
    name_terms = F.transform(name_tokens, lambda token: F.concat(F.lit("name:"), token))
    terms = F.array_union(name_terms, _tokenize(F.col("mission")))
    examples = (
        charities.filter(F.col("ein").isNotNull() & (F.col("mission") != ""))
        .withColumn(
            "label", F.nullif(F.substring_index("categories", ", ", 1), F.lit(""))
        )
        .select("ein", "label", _assign_split().alias("split"), terms.alias("terms"))
        .checkpoint()
    )
    train_set = examples.filter(F.col("split") == "train")
    model_path = f"{output_dir}/cause_model"

    if train:
        if train_set.isEmpty():
            null_prediction = {
                "predicted": F.lit(None).cast("string"),
                "confidence": F.lit(0.0),
            }
            return examples.drop("terms").withColumns(null_prediction)
        counts = (
            train_set.select(
                F.col("label").alias("cause"), F.explode_outer("terms").alias("term")
            )
            .groupBy("cause", "term")
            .agg(F.count("term").alias("n"))
            .checkpoint()
        )
        total_count, vocab_size = counts.agg(
            F.sum("n"), F.count_distinct("term")
        ).first()
        # A term's score is the negative log of its smoothed frequency in all other causes. This
        # decomposes into the cause's `base`, a `weight` if the cause has the term, and a component
        # that is constant across causes.
        complement_count = total_count - F.sum("n") + vocab_size + 1
        causes = counts.groupBy("cause").agg(F.log(complement_count).alias("base"))
        causes.write.parquet(f"{model_path}/causes", mode="overwrite")
        term_count = F.sum("n").over(Window.partitionBy("term")) + 1
        # Cast to decimal so that sums do not depend on the order of addition.
        weight = (
            F.log(term_count / (term_count - F.col("n")))
            .cast("decimal(8, 6)")
            .alias("weight")
        )
        weights = counts.dropna().select("term", "cause", weight).join(causes, "cause")
        weights.write.parquet(f"{model_path}/weights", mode="overwrite")

    weights = spark.read.parquet(f"{model_path}/weights")
    doc_terms = examples.select(
        "ein", F.size("terms").alias("n"), F.explode("terms").alias("term")
    )
    weighted_terms = _join_term_weights(doc_terms, weights)
    # Of the causes that share no term with a profile, only the one with the highest base can win.
    fallback = (
        spark.read.parquet(f"{model_path}/causes")
        .orderBy(F.desc("base"), "cause")
        .first()
    )
    zero_weight = F.lit(0).cast(weights.schema["weight"].dataType)
    fallback_rows = examples.select("ein", F.size("terms").alias("n")).withColumns(
        {
            "cause": F.lit(fallback.cause),
            "base": F.lit(fallback.base),
            "weight": zero_weight,
        }
    )
    odds = F.exp(F.col("score") - F.max("score").over(Window.partitionBy("ein")))
    predictions = (
        weighted_terms.select(*fallback_rows.columns)
        .unionByName(fallback_rows)
        .groupBy("ein", "cause")
        .agg((F.sum("weight") + F.max(F.col("n") * F.col("base"))).alias("score"))
        .withColumn("odds", odds)
        .groupBy("ein")
        .agg(
            F.min_by("cause", F.struct(-F.col("score"), "cause")).alias("predicted"),
            F.round(1 / F.sum("odds"), 6).alias("confidence"),
        )
    )
    scored = examples.drop("terms").join(predictions.hint("merge"), "ein").checkpoint()
    is_correct = (F.col("predicted") == F.col("label")).cast("int")
    (
        scored.filter(F.col("split") == "test")
        .agg(F.count("*").alias("n_test"), F.avg(is_correct).alias("accuracy"))
        .write.json(f"{output_dir}/cause_metrics", mode="overwrite")
    )
    return scored


def predict_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train: bool = True,
    table: str | None = None,
) -> DataFrame:
    """Predict a rating from registry features for each profile found in the registry.

    The ``label`` is the stored rating if it is between 0 and 100. The metrics report the mean
    absolute error of the model and of a baseline that always predicts the training mean.
    """
    output_dir = output_dir or new_work_dir(spark, "ratings")
    ensure_checkpoint_dir(spark)
    charities = (
        spark.table(table)
        if table
        else spark.read.parquet(f"{data_dir}/charities.parquet")
    )
    master = spark.read.parquet(f"{data_dir}/registry_master.parquet")

    label = F.when(F.col("rating").between(0, 100), F.col("rating"))
    examples = (
        charities.select("ein", label.alias("label"))
        .join(build_registry_features(master), "ein")
        .withColumn("split", _assign_split())
        .checkpoint()
    )
    train_set = examples.filter(F.col("split") == "train")
    train_mean = train_set.agg(F.avg("label")).first()[0]

    if not train:
        model = PipelineModel.load(f"{output_dir}/rating_model")
    elif train_mean is None:
        null_prediction = F.lit(None).cast("double")
        return examples.select(
            "ein", "label", "split", null_prediction.alias("predicted")
        )
    else:
        model = Pipeline(stages=[LinearRegression(regParam=0.1, solver="normal")]).fit(
            train_set
        )
        model.write().overwrite().save(f"{output_dir}/rating_model")

    predicted = F.least(F.greatest("prediction", F.lit(0.0)), F.lit(100.0))
    scored = model.transform(examples).select(
        "ein", "label", "split", predicted.alias("predicted")
    )
    (
        scored.filter(F.col("split") == "test")
        .agg(
            F.count("*").alias("n_test"),
            F.avg(F.abs(F.col("label") - F.col("predicted"))).alias(
                "mean_absolute_error"
            ),
            F.avg(F.abs(F.col("label") - F.lit(train_mean))).alias("baseline_error"),
        )
        .write.json(f"{output_dir}/rating_metrics", mode="overwrite")
    )
    return scored


def predict_page_yield(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train: bool = True,
    base_url: str = BASE_URL,
) -> DataFrame:
    """Predict the ``probability`` of a successful page fetch for each registry key.

    The ``label`` is true if any capture of the key had a 2xx status and a non-empty body, and null
    if the key was never fetched. Fetching those keys by descending probability finds pages fastest.
    """
    output_dir = output_dir or new_work_dir(spark, "page-yield")
    ensure_checkpoint_dir(spark)
    master = spark.read.parquet(f"{data_dir}/registry_master.parquet")
    captures = spark.read.parquet(f"{data_dir}/page_captures.parquet")

    url_prefix = base_url + PAGE_PATH
    is_success = F.coalesce(
        F.col("status").between(200, 299) & (F.col("html") != ""), F.lit(False)
    )
    fetch_labels = (
        captures.filter(F.col("url").startswith(url_prefix))
        .groupBy(F.substr("url", F.lit(len(url_prefix) + 1)).alias("ein"))
        .agg(F.bool_or(is_success).alias("label"))
    )
    examples = (
        build_registry_features(master)
        .join(fetch_labels, "ein", "left")
        .withColumns(
            {"split": _assign_split(), "has_page": F.col("label").cast("double")}
        )
        # Declare the label as binary in case the training set contains only one class.
        .withMetadata("has_page", {"ml_attr": {"type": "binary"}})
        .checkpoint()
    )
    train_set = examples.filter(F.col("split") == "train")

    if train:
        if train_set.isEmpty():
            return examples.select(
                "ein", "label", "split", F.lit(0.5).alias("probability")
            )
        estimator = LogisticRegression(
            labelCol="has_page", regParam=0.01, maxIter=20, tol=1e-3
        )
        estimator.fit(train_set).write().overwrite().save(f"{output_dir}/yield_model")

    scored = LogisticRegressionModel.load(f"{output_dir}/yield_model").transform(
        examples
    )
    test_set = scored.filter(F.col("split") == "test")
    auc = BinaryClassificationEvaluator(labelCol="has_page").evaluate(test_set)
    has_both_labels = F.bool_or("label") & ~F.bool_and("label")
    test_set.agg(
        F.count("*").alias("n_test"),
        F.when(has_both_labels, auc).alias("area_under_roc"),
    ).write.json(f"{output_dir}/yield_metrics", mode="overwrite")
    probability = vector_to_array(F.col("probability"))[1]
    return scored.select("ein", "label", "split", probability.alias("probability"))


def mission_themes(
    spark: SparkSession,
    data_dir: str,
    n_themes: int = 20,
    seed: int = 0,
    output_dir: str | None = None,
    table: str | None = None,
    n_partitions: int = 8,
) -> DataFrame:
    """Cluster keyed profiles into themes using k-means on the TF-IDF vectors of their missions.

    Each theme's size and top ten keywords are written to ``themes``. The ``label``, the profile's
    first listed cause, is returned only for comparison. Each word is a separate feature, and a
    large vocabulary stays on the executors. Results are deterministic for the same rows, ``seed``
    and ``n_partitions``; use one partition per few hundred thousand missions.
    """
    output_dir = output_dir or new_work_dir(spark, "themes")
    ensure_checkpoint_dir(spark)
    charities = (
        spark.table(table)
        if table
        else spark.read.parquet(f"{data_dir}/charities.parquet")
    )

    has_words = F.col("mission").rlike("[A-Za-z]")
    missions = charities.filter(F.col("ein").isNotNull() & has_words).select(
        "ein",
        F.nullif(F.substring_index("categories", ", ", 1), F.lit("")).alias("label"),
        F.array_distinct(_tokenize(F.col("mission"))).alias("words"),
    )
    clustered = cluster_by_tfidf(missions, "ein", n_themes, seed, n_partitions)
    assignments = clustered.select(
        "ein", "label", F.col("cluster").alias("theme"), "words"
    ).checkpoint()

    # A word ranks highly if it is frequent within the theme and rare in other themes.
    n_in_theme = F.count("*")
    weight = (
        n_in_theme / F.sum(n_in_theme).over(Window.partitionBy("word")) * n_in_theme
    )
    rank_window = Window.partitionBy("theme").orderBy(F.desc("weight"), "word")
    top_keywords = (
        assignments.select("theme", F.explode("words").alias("word"))
        .groupBy("theme", "word")
        .agg(weight.alias("weight"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= 10)
        .groupBy("theme")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "word")))["word"].alias(
                "words"
            )
        )
    )
    theme_sizes = assignments.groupBy("theme").agg(F.count("*").alias("n_charities"))
    theme_sizes.join(top_keywords, "theme").write.json(
        f"{output_dir}/themes", mode="overwrite"
    )
    return assignments.drop("words")


def build_registry_features(master: DataFrame) -> DataFrame:
    """Build a ``features`` vector from the most recently loaded registry row for each ``ein``.

    Amounts are heavy-tailed, so they are log-transformed. An organization's size is its income,
    falling back to its assets. Missing values are imputed as zero and flagged with an indicator.
    No step is fitted to the data, so features stay compatible with a saved model across runs.
    """
    log_income = F.log10(F.when(F.col("income_amt") > 0, F.col("income_amt")))
    log_assets = F.log10(F.when(F.col("asset_amt") > 0, F.col("asset_amt")))
    ruling_year = F.regexp_substr("ruling", F.lit(r"\A(18|19|20)[0-9]{2}")).cast("int")
    entry = F.struct(
        "income_amt", "asset_amt", "ruling", "ntee_cd", "subsection", "group_no"
    )
    raw_features = (
        master.filter(F.col("ein").isNotNull())
        .groupBy("ein")
        .agg(F.max_by(entry, "row_id").alias("entry"))
        .select("ein", "entry.*")
        .withColumns(
            {
                "log_size": F.coalesce(log_income, log_assets, F.lit(0.0)),
                "log_assets": F.coalesce(log_assets, log_income, F.lit(0.0)),
                "ruling_decade": F.coalesce((ruling_year - 2000) / 10, F.lit(0.0)),
                "no_income": log_income.isNull(),
                "no_size": log_income.isNull() & log_assets.isNull(),
                "no_ruling": ruling_year.isNull(),
                "sector": F.upper(F.substring("ntee_cd", 1, 1)),
                "in_group": F.col("group_no") != NO_GROUP,
            }
        )
    )

    def one_hot_encode(column: str, categories: tuple[str, ...]) -> Column:
        # Unknown categories map to index 0, and nulls are encoded as all zeros.
        index = F.array_position(
            F.split(F.lit(" ".join(categories)), " "), F.col(column).cast("string")
        )
        indices = F.sequence(F.lit(0), F.lit(len(categories)))
        return F.transform(indices, lambda i: i.eqNullSafe(index).cast("double"))

    numeric = F.array(*[F.col(column).cast("double") for column in NUMERIC_FEATURES])
    features = F.concat(
        numeric, *[one_hot_encode(*item) for item in CATEGORICAL_FEATURES.items()]
    )
    return raw_features.select("ein", array_to_vector(features).alias("features"))


def _join_term_weights(doc_terms: DataFrame, weights: DataFrame) -> DataFrame:
    """Join ``doc_terms`` to the model's ``weights``, broadcasting only data of measured size.

    Spark estimates the size of the exploded terms from their compressed source file, and would
    collect all of them on the driver to broadcast them. Every join here therefore has a hint.

    The most frequent terms match the most causes and produce nearly all output rows. As many as fit
    are broadcast so that a profile's weights can be summed map-side. The remaining terms use a
    salted sort-merge join.
    """
    if fits_broadcast(weights):
        return doc_terms.join(F.broadcast(weights), "term")

    frequency_bands = doc_terms.groupBy("term").agg(
        F.floor(F.log2(F.count("*"))).alias("band")
    )
    banded = weights.join(frequency_bands.hint("merge"), "term").checkpoint()
    row_bytes = F.octet_length("term") + F.octet_length("cause") + 96
    remaining_bytes = broadcast_limit(doc_terms.sparkSession)
    broadcast_bands = []
    for band, n_bytes in sorted(banded.groupBy("band").agg(F.sum(row_bytes)).collect())[
        ::-1
    ]:
        remaining_bytes -= n_bytes
        if remaining_bytes >= 0:
            broadcast_bands.append(band)
    is_common = F.col("band").isin(broadcast_bands)
    common_weights, rare_weights = (
        banded.filter(cond).drop("band") for cond in (is_common, ~is_common)
    )

    rare_terms = doc_terms.join(
        F.broadcast(common_weights.select("term").distinct()), "term", "left_anti"
    )
    salted_terms = rare_terms.withColumn("salt", F.pmod(F.hash("ein"), N_SALTS))
    salted_weights = (
        salted_terms.select("term", "salt")
        .distinct()
        .join(rare_weights.hint("merge"), "term")
    )
    rare_matches = salted_terms.join(
        salted_weights.hint("merge"), ["term", "salt"]
    ).drop("salt")
    return doc_terms.join(F.broadcast(common_weights), "term").unionByName(rare_matches)


def _assign_split() -> Column:
    return (
        F.when(F.col("label").isNull(), "unlabelled")
        .when(F.col("ein").endswith("0") | F.col("ein").endswith("5"), "test")
        .otherwise("train")
    )


def _tokenize(text: Column) -> Column:
    """Split ``text`` into lowercase tokens of consecutive ASCII letters."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit("[a-z]+"), 0)
