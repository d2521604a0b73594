import os
import random
import re
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path
from statistics import correlation, mean
from string import ascii_lowercase

import pytest

from almoner.functions import clustering
from almoner.operators import models
from tests import page_model
from tests.support import (
    PAGE_URL,
    assert_rows,
    read_json_dataset,
    read_table,
    collect_rows,
    write_table,
)

SUPERVISED = [models.predict_causes, models.predict_ratings, models.predict_page_yield]
SYNTHETIC_WORDS = ["".join(letters) for letters in product(ascii_lowercase, repeat=3)]


def scale_dir(name):
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def make_labelled_row(ein, label):
    split = (
        "unlabelled"
        if label is None
        else "test" if ein.endswith(("0", "5")) else "train"
    )
    return {"ein": ein, "label": label, "split": split}


def main_cause(profile):
    return (profile["categories"] or "").split(", ")[0] or None


def keyed_profiles(data_dir):
    return [row for row in read_table(data_dir, "charities") if row["ein"] is not None]


def registered_keys(data_dir):
    return {row["ein"] for row in read_table(data_dir, "registry_master")} - {None}


def generate_synthetic_profiles(n_profiles):
    """Yield profiles whose missions mix one shared word, cause-specific words and rare words."""
    rng = random.Random(0)
    for i in range(n_profiles):
        cause = rng.randrange(8)
        words = rng.sample(SYNTHETIC_WORDS[10 * cause : 10 * cause + 25], 6)
        mission = " ".join(["we", *words, *rng.sample(SYNTHETIC_WORDS[200:4000], 3)])
        yield {"ein": str(i), "mission": mission, "categories": f"Cause {cause}"}


def test_every_profile_with_a_mission_gets_a_known_cause(spark, data_dir):
    expected = [
        make_labelled_row(p["ein"], main_cause(p))
        for p in keyed_profiles(data_dir)
        if p["mission"]
    ]
    scored_df = models.predict_causes(spark, data_dir)
    assert_rows(scored_df.select("ein", "label", "split"), expected)
    train_labels = {row["label"] for row in expected if row["split"] == "train"}
    assert all(
        row.predicted in train_labels and 0 <= row.confidence <= 1
        for row in scored_df.collect()
    )


def test_every_registered_profile_gets_a_rating_in_range(spark, data_dir):
    expected = [
        make_labelled_row(
            row["ein"], rating if rating is not None and 0 <= rating <= 100 else None
        )
        for row in keyed_profiles(data_dir)
        for rating in [row["rating"]]
    ]
    registered = registered_keys(data_dir)
    scored_df = models.predict_ratings(spark, data_dir)
    assert_rows(
        scored_df.drop("predicted"),
        [row for row in expected if row["ein"] in registered],
    )
    assert all(0 <= row.predicted <= 100 for row in scored_df.collect())


def test_every_registry_key_gets_a_probability(spark, data_dir):
    has_page = {}
    for capture in page_model.distinct_captures(data_dir):
        is_page = capture["status"] in range(200, 300) and bool(capture["html"])
        has_page[capture["url"]] = has_page.get(capture["url"]) or is_page
    expected = [
        make_labelled_row(ein, has_page.get(PAGE_URL + ein))
        for ein in registered_keys(data_dir)
    ]
    scored_df = models.predict_page_yield(spark, data_dir)
    assert_rows(scored_df.drop("probability"), expected)
    assert all(0 <= row.probability <= 1 for row in scored_df.collect())


def test_identical_missions_share_a_theme(spark, data_dir, tmp_path):
    missions = {
        row["ein"]: (row["mission"] or "").encode().lower()
        for row in keyed_profiles(data_dir)
    }
    assignments = models.mission_themes(
        spark, data_dir, output_dir=str(tmp_path)
    ).collect()
    eins_with_text = [ein for ein, mission in missions.items() if mission.islower()]
    assert sorted(row.ein for row in assignments) == sorted(eins_with_text)
    assert {row.theme for row in assignments} <= set(range(20))
    pairs = {(missions[row.ein], row.theme) for row in assignments}
    assert len(pairs) == len(dict(pairs))

    themes = read_json_dataset(tmp_path / "themes")
    assert {t["theme"]: t["n_charities"] for t in themes} == Counter(
        row.theme for row in assignments
    )
    assert all(theme["words"] for theme in themes)


@pytest.mark.parametrize("scale, least", [("sf0.01", 0.4), ("sf0.1", 0.7)])
def test_cause_model_holdout_accuracy(spark, tmp_path, scale, least):
    scored = models.predict_causes(spark, scale_dir(scale), str(tmp_path)).collect()
    accuracy = mean(row.predicted == row.label for row in scored if row.split == "test")
    assert accuracy >= least
    assert read_json_dataset(tmp_path / "cause_metrics")[0][
        "accuracy"
    ] == pytest.approx(accuracy)


@pytest.mark.parametrize("scale, most", [("sf0.01", 1.0), ("sf0.1", 0.85)])
def test_rating_model_holdout_mae(spark, tmp_path, scale, most):
    scored = models.predict_ratings(spark, scale_dir(scale), str(tmp_path)).collect()
    holdout = [row for row in scored if row.split == "test"]
    training_mean = mean(row.label for row in scored if row.split == "train")
    mae = mean(abs(row.label - row.predicted) for row in holdout)
    baseline_mae = mean(abs(row.label - training_mean) for row in holdout)
    assert (
        correlation([row.label for row in holdout], [row.predicted for row in holdout])
        > 0
    )
    assert mae <= most * baseline_mae
    (metrics,) = read_json_dataset(tmp_path / "rating_metrics")
    assert metrics["mean_absolute_error"] == pytest.approx(mae)
    assert metrics["baseline_error"] == pytest.approx(baseline_mae)


@pytest.mark.parametrize("scale, least", [("sf0.01", 0.6), ("sf0.1", 0.7)])
def test_page_yield_model_holdout_auc(spark, tmp_path, scale, least):
    scored = models.predict_page_yield(spark, scale_dir(scale), str(tmp_path)).collect()
    positives = [row.probability for row in scored if row.split == "test" and row.label]
    negatives = [
        row.probability for row in scored if row.split == "test" and not row.label
    ]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    auc = u_statistic / len(positives) / len(negatives)
    assert auc >= least
    (metrics,) = read_json_dataset(tmp_path / "yield_metrics")
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.01)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_unsupervised_themes_align_with_cause_labels(spark, scale):
    label_counts = defaultdict(Counter)
    for row in models.mission_themes(spark, scale_dir(scale)).dropna().collect():
        label_counts[row.theme][row.label] += 1
    n_majority = sum(max(counts.values()) for counts in label_counts.values())
    assert len(label_counts) >= 10
    assert n_majority >= 0.3 * sum(counts.total() for counts in label_counts.values())


def test_cause_model_handles_high_cardinality_labels(spark, tmp_path):
    profiles = [
        {"ein": f"{i}{suffix}", "mission": word, "categories": f"Cause {i}"}
        for i, word in enumerate(SYNTHETIC_WORDS[:1200])
        for suffix in (1, 5)
    ]
    write_table(tmp_path, "charities", profiles)
    scored = models.predict_causes(spark, str(tmp_path)).collect()
    assert len(scored) == 2400 and all(row.predicted == row.label for row in scored)


def test_profiles_are_not_broadcast_when_cause_model_is_large(
    spark, tmp_path, monkeypatch
):
    write_table(tmp_path, "charities", generate_synthetic_profiles(1000))
    expected_df = models.predict_causes(spark, str(tmp_path))
    original_checkpoint = type(expected_df).checkpoint
    broadcasts = []

    def checkpoint_spy(df):
        plan = spark._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )
        broadcasts.extend(re.findall(r"\) BroadcastExchange\nInput .*", plan))
        return original_checkpoint(df)

    monkeypatch.setattr(type(expected_df), "checkpoint", checkpoint_spy)
    # The table's file is below this threshold and the model is above it.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        assert_rows(
            models.predict_causes(spark, str(tmp_path)), collect_rows(expected_df)
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert broadcasts and not [columns for columns in broadcasts if "ein#" in columns]


def test_distributed_clustering_of_large_vocabulary_gives_same_themes(
    spark, tmp_path, monkeypatch
):
    profiles = [*generate_synthetic_profiles(2000), {"ein": "only we", "mission": "We"}]
    write_table(tmp_path, "charities", profiles + profiles[:20])
    expected = collect_rows(models.mission_themes(spark, str(tmp_path), n_themes=4))
    original_fit = clustering.KMeans._fit
    feature_dims = []

    def fit_spy(k_means, df):
        feature_dims.append(len(df.first().features))
        return original_fit(k_means, df)

    monkeypatch.setattr(clustering.KMeans, "_fit", fit_spy)
    monkeypatch.setattr(clustering, "DRIVER_WORDS", 500)
    monkeypatch.setattr(clustering, "N_SLOTS", 1024)
    monkeypatch.setattr(clustering, "BLOCK_WORDS", 8000)
    assert_rows(models.mission_themes(spark, str(tmp_path), n_themes=4), expected)
    vocabulary = {word for profile in profiles for word in profile["mission"].split()}
    assert max(feature_dims) < len(vocabulary) / 2


def test_many_small_topics_still_give_many_themes(spark, tmp_path):
    missions = [
        " ".join(SYNTHETIC_WORDS[3 * topic : 3 * topic + 3]) for topic in range(250)
    ] * 10
    profiles = [{"ein": str(i), "mission": text} for i, text in enumerate(missions)]
    write_table(tmp_path, "charities", profiles)
    assert (
        len(
            {row.theme for row in models.mission_themes(spark, str(tmp_path)).collect()}
        )
        >= 10
    )


@pytest.mark.parametrize("job", SUPERVISED)
def test_saved_model_scores_unlabelled_data(spark, sample_dir, tmp_path, job):
    expected = collect_rows(job(spark, sample_dir, str(tmp_path)))

    profiles = read_table(sample_dir, "charities")
    unlabelled = [
        {**profile, "categories": None, "rating": None} for profile in profiles
    ]
    write_table(tmp_path, "charities", unlabelled)
    write_table(tmp_path, "registry_master", read_table(sample_dir, "registry_master"))
    write_table(tmp_path, "page_captures", [])
    rescored_df = job(spark, str(tmp_path), str(tmp_path), train=False)
    assert_rows(rescored_df.drop("label", "split"), expected)


@pytest.mark.parametrize("job", [models.predict_causes, models.mission_themes])
def test_results_are_independent_of_file_layout_and_row_order(
    spark, sample_dir, tmp_path, job
):
    for part in range(3):
        write_table(
            tmp_path,
            "charities",
            read_table(sample_dir, "charities")[::-1][part::3],
            part,
        )
    assert_rows(job(spark, str(tmp_path)), collect_rows(job(spark, sample_dir)))


@pytest.mark.parametrize("job", [*SUPERVISED, models.mission_themes])
@pytest.mark.parametrize("ein, status", [("1", 200), ("1", 404), ("5", 200)])
def test_handles_single_row_input(spark, tmp_path, job, ein, status):
    profile = {"ein": ein, "mission": "a", "categories": "A", "rating": 0}
    write_table(tmp_path, "charities", [profile])
    write_table(tmp_path, "registry_master", [{"row_id": 1, "ein": ein}])
    capture = {"seq": 1, "url": PAGE_URL + ein, "status": status, "html": "x"}
    write_table(tmp_path, "page_captures", [capture])
    (row,) = collect_rows(job(spark, str(tmp_path)))
    assert 0 <= row.get("probability", 0) <= 1
    assert (row.get("predicted", "") is None) == (ein == "5" and "predicted" in row)


def test_registry_codes_have_no_feature_collisions(spark, tmp_path):
    codes = [(chr(ord("A") + n % 26), f"{n:02d}") for n in range(100)]
    rows = [
        {"row_id": n, "ein": str(n), "ntee_cd": sector, "subsection": subsection}
        for n, (sector, subsection) in enumerate(codes)
    ]
    write_table(tmp_path, "registry_master", rows)
    features_df = models.build_registry_features(
        spark.read.parquet(f"{tmp_path}/registry_master.parquet")
    )
    feature_sums = sum(row.features.toArray() for row in features_df.collect())[
        len(models.NUMERIC_FEATURES) :
    ]
    assert (feature_sums > 0).sum() == 26 + 100
