"""Test that the models beat their baselines on held-out data without label leakage."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from kgrank.functions.terms import POSITIONS, is_complete_triple
from kgrank.learning import grades, links, types
from kgrank.plans.checkpoints import measure
from kgrank.sources.tables import SCHEMAS, VOCABULARY
from tests.comparing import assert_rows, read_report
from tests.samples import EDGE_CASE_TABLES, TYPE
from tests.settings import overriding

EDGE_CASE_TRIPLES = {
    row[:3] for row in EDGE_CASE_TABLES["triples"] if None not in row[:3]
}


def is_held_out(subject):
    return zlib.crc32(subject.encode()) % 5 == 0


@pytest.fixture(scope="module")
def triples(spark, medium_tables):
    raw_df = spark.read.schema(SCHEMAS["triples"]).parquet(
        f"{medium_tables}/triples.parquet"
    )
    return raw_df.filter(is_complete_triple())


def test_grade_model_beats_mean_baseline_without_leakage(
    spark, triples, medium_tables, tmp_path
):
    fact_ratings_df = spark.read.schema(SCHEMAS["fact_ratings"]).parquet(
        f"{medium_tables}/fact_ratings.parquet"
    )
    ratings_df = fact_ratings_df
    model_dir = f"{tmp_path}/model"
    predictions = grades.train_and_predict_grades(
        triples, ratings_df, model_dir
    ).collect()
    grade_by_triple = {row[:3]: row.predicted_grade for row in predictions}
    labeled = ratings_df.filter(F.col("grade").isNotNull()).collect()
    mean = np.mean([r.grade for r in labeled if not r.held_out])
    errors = [
        (r.grade - grade_by_triple[r.s, r.p, r.o], r.grade - mean)
        for r in labeled
        if r.held_out
    ]
    rmse, baseline_rmse = np.sqrt(np.mean(np.square(errors), axis=0))
    assert rmse <= 0.8 * baseline_rmse
    assert float(read_report(model_dir)["Test RMSE"]) == pytest.approx(rmse)
    assert float(read_report(model_dir)["Baseline RMSE"]) == pytest.approx(
        baseline_rmse
    )

    flipped_grade = F.when(F.col("held_out"), 3 - F.col("grade")).otherwise(
        F.col("grade")
    )
    flipped_df = ratings_df.withColumn("grade", flipped_grade)
    assert_rows(
        grades.train_and_predict_grades(triples, flipped_df, f"{tmp_path}/other"),
        predictions,
        rel=1e-6,
    )
    reloaded_df = grades.GradeModel.load(spark, model_dir).predict(
        grades.build_triple_features(triples, ratings_df)
    )
    assert_rows(reloaded_df.select(*POSITIONS, "predicted_grade"), predictions)


def test_type_model_beats_majority_class_baseline_without_leakage(triples, tmp_path):
    classes = defaultdict(set)
    for row in triples.filter(F.col("p") == TYPE).collect():
        classes[row.s].add(row.o)
    train_counts = Counter(
        c for s, labels in classes.items() if not is_held_out(s) for c in labels
    )
    majority_class = train_counts.most_common(1)[0][0]

    predictions = types.predict_missing_types(
        triples, f"{tmp_path}/model", VOCABULARY
    ).collect()
    test_rows = [row for row in predictions if row.is_test]
    assert {row.s for row in test_rows} == set(filter(is_held_out, classes))
    assert {row.predicted_class for row in predictions} <= train_counts.keys()
    accuracy = np.mean([row.predicted_class in classes[row.s] for row in test_rows])
    assert accuracy >= 3 * np.mean(
        [majority_class in classes[row.s] for row in test_rows]
    )
    assert float(read_report(f"{tmp_path}/model")["Test accuracy"]) == pytest.approx(
        accuracy
    )

    is_test_label = (F.col("p") == TYPE) & (F.crc32(F.col("s").cast("binary")) % 5 == 0)
    masked_object = F.when(is_test_label, "<hidden>").otherwise(F.col("o"))
    masked_df = triples.withColumn("o", masked_object)
    assert_rows(
        types.predict_missing_types(masked_df, f"{tmp_path}/other", VOCABULARY),
        predictions,
    )


def test_type_model_supports_multiple_class_blocks(table, either_size):
    triples_df = table(
        [(f"<s{c}-{n}>", f"<p{c}>", '"x"') for c in range(7) for n in range(c + 2)]
    )
    labels = [(f"<s{c}-{n}>", f"<C{c}>") for c in range(7) for n in range(1, c + 2)]
    features = types.build_subject_features(triples_df)
    model = types.train_type_model(
        table(labels, "s string, class_term string"), features, width=3
    )
    expected = [
        *((f"<s{c}-0>", f"<C{c}>") for c in range(7)),
        ("<featureless>", "<C6>"),
    ]
    subjects = measure(table([row[:1] for row in expected], "s string"))
    assert_rows(model.predict(subjects, features), expected)


def test_small_type_model_predicts_same_classes_without_shuffle_join(spark, table):
    feature_pairs = [(n, n * k % 23) for n in range(120) for k in range(1, n % 5 + 2)]
    rows = [(f"<s{n}>", f"<p{k}>", '"x"') for n, k in feature_pairs]
    rows += [("<s100>", "<unknown>", '"x"'), ("<stranger>", "<unknown>", '"x"')]
    labels = [(f"<s{n}>", f"<C{n % 11}>") for n in range(80)] + [
        ("<featureless>", "<Bare>")
    ]
    features = types.build_subject_features(table(rows))
    model = types.train_type_model(
        table(labels, "s string, class_term string"), features, width=5
    )
    subjects = measure(table(sorted({row[:1] for row in rows}), "s string"))
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        expected = model.predict(subjects, features).collect()

    join_calls = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(types, "balanced_join", lambda *args: join_calls.append(args))
        assert_rows(model.predict(subjects, features), expected)
    assert not join_calls


def test_link_prediction_beats_popularity_baseline(triples):
    links_df = triples.filter(~F.col("o").startswith('"')).select(*POSITIONS).distinct()
    is_test = F.xxhash64(*POSITIONS) % 10 == 0
    test, train = links_df.filter(is_test), links_df.filter(~is_test)
    predictions = links.predict_links(train, test, vocabulary=VOCABULARY).collect()
    test, train = set(map(tuple, test.collect())), set(map(tuple, train.collect()))
    assert not train & {row[:3] for row in predictions}
    assert max(Counter(row.s for row in predictions).values()) == 5

    popular_pairs = [
        pair for pair, _ in Counter(triple[1:] for triple in train).most_common(30)
    ]
    baseline = [
        [(s, *p) for p in popular_pairs if (s, *p) not in train][:5] for s, _, _ in test
    ]
    baseline_hits = test & {triple for top_k in baseline for triple in top_k}
    assert len(test & {row[:3] for row in predictions}) > 1.3 * len(baseline_hits)
