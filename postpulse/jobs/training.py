"""Jobs that train and save a model, run inference with the saved copy and evaluate it.

Each job writes its metrics, along with those of a simple baseline, to ``evaluation.json``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from postpulse import files, schemas
from postpulse.functions.numbers import POLARITIES
from postpulse.jobs import lookups
from postpulse.models import classifiers, forecast
from postpulse.models.naive_bayes import NaiveBayes, compute_accuracy
from postpulse.models.suggestions import Suggester
from postpulse.models.word_weights import learn_word_weights
from postpulse.operators.posts import deduplicate_posts, is_original_english_post
from postpulse.plans.workspace import run_concurrently, stage_to_parquet
from postpulse.sources import readers, writers


def classify_sentiment(
    spark: SparkSession, posts: str, labels: str, output: str
) -> DataFrame:
    """Train a sentiment model on human labels and write ``predictions`` for all English posts."""
    files.validate_paths(spark, output, posts=posts, labels=labels)
    posts_df = readers.read_posts(spark, posts)
    labels_df = readers.read_table(spark, labels, schemas.POST_LABELS_SCHEMA)
    classifiers.train_sentiment(posts_df, labels_df).save(f"{output}/model")
    model = NaiveBayes.load(spark, f"{output}/model")
    scored_df = classifiers.predict_sentiment(model, posts_df)
    predictions_df = writers.write_table(scored_df, output, "predictions")
    test_labels_df = labels_df.filter(col("held_out") & col("label").isin(*POLARITIES))
    eval_df = predictions_df.join(
        test_labels_df.withColumnRenamed("label", "truth"), "post_id"
    )
    writers.write_evaluation(compute_accuracy(eval_df, model.commonest_label), output)
    return predictions_df


def classify_states(
    spark: SparkSession, posts: str, shapes: str, output: str, codes: str | None = None
) -> DataFrame:
    """Train a text classifier on geolocated posts and predict the state of other English posts.

    The last three hours are held out of training; their geolocated posts form the test set.
    """
    files.validate_paths(spark, output, posts=posts, shapes=shapes, codes=codes)
    posts_df = readers.read_posts(spark, posts)
    states, is_train = run_concurrently(
        spark,
        lambda: lookups.load_states(spark, shapes, codes),
        lambda: classifiers.is_before_test_period(posts_df),
    )
    classifiers.train_states(posts_df, states, is_train).save(f"{output}/model")
    model = NaiveBayes.load(spark, f"{output}/model")
    scored_df = classifiers.predict_states(model, posts_df, states, is_train)
    predictions_df = writers.write_table(scored_df, output, "predictions")
    writers.write_evaluation(
        compute_accuracy(predictions_df, model.commonest_label), output
    )
    return predictions_df.select(
        "post_id", col("predicted").alias("state_code"), "confidence"
    )


def suggest_hashtags(spark: SparkSession, posts: str, output: str) -> DataFrame:
    """Train a word-hashtag association model and suggest three hashtags per recent post."""
    files.validate_paths(spark, output, posts=posts)
    posts_df = readers.read_posts(spark, posts)
    is_train = classifiers.is_before_test_period(posts_df)
    train_df = deduplicate_posts(
        posts_df, "text", where=is_original_english_post() & is_train
    )
    test_df = stage_to_parquet(
        deduplicate_posts(
            posts_df, "text", where=is_original_english_post() & ~is_train
        )
    )
    model = Suggester.train(train_df).saved(f"{output}/model")
    suggestions_df = writers.write_table(model.suggest(test_df), output, "suggestions")
    writers.write_evaluation(model.hits(suggestions_df, test_df), output)
    return suggestions_df


def forecast_hashtags(spark: SparkSession, posts: str, output: str) -> DataFrame:
    """Backtest five-minute-ahead forecasts of the top hashtags over the last three hours."""
    files.validate_paths(spark, output, posts=posts)
    backtest_df = forecast.backtest(readers.read_posts(spark, posts))
    forecasts_df = writers.write_table(backtest_df, output, "forecasts")
    writers.write_evaluation(forecast.errors(forecasts_df), output)
    return forecasts_df.drop("baseline")


def learn_word_table(
    spark: SparkSession, posts: str, labels: str, output: str
) -> DataFrame:
    """Learn the ``word_weights`` table from human labels, covering slang that a lexicon lacks."""
    files.validate_paths(spark, output, posts=posts, labels=labels)
    labels_df = readers.read_table(spark, labels, schemas.POST_LABELS_SCHEMA)
    weights_df = learn_word_weights(readers.read_posts(spark, posts), labels_df)
    return writers.write_table(weights_df, output, "word_weights")
