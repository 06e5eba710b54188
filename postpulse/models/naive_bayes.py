"""A naive Bayes text classifier, stored as a DataFrame to support any vocabulary size."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    exp,
    explode,
    expr,
    lit,
    log,
    map_from_entries,
    posexplode_outer,
    struct,
    transform,
    try_element_at,
    when,
)

from postpulse import files
from postpulse.functions.json_values import nested_literal
from postpulse.plans.joins import Lookup
from postpulse.plans.rows import evaluate_once
from postpulse.plans.workspace import stage_to_parquet
from postpulse.sources import writers

# Weights shrink towards zero to discount sampling noise. They are halved for a term whose most
# extreme count lies this many standard deviations from its expected value.
SHRINKAGE_DEVIATIONS = 2.0
# Weights are quantized to multiples of this, so their sums don't depend on summation order.
WEIGHT_UNIT = 1e-6

_TERMS_SCHEMA = "term string, weights array<int>"


def _term_weights(terms: DataFrame) -> DataFrame:
    """Compute ``(term, weights)`` from the observed and expected counts per label in ``cells``."""
    chi_squared = transform(
        "cells",
        lambda cell: (cell["seen"] - cell["expected"]) ** 2 / (cell["expected"] + 1),
    )
    shrinkage = col("surprise") / (col("surprise") + SHRINKAGE_DEVIATIONS**2)
    weights = transform(
        "cells",
        lambda cell: shrinkage * log((cell["seen"] + 1) / (cell["expected"] + 1)),
    )
    quantized = transform(weights, lambda weight: (weight / WEIGHT_UNIT).cast("int"))
    scored = evaluate_once(
        terms.withColumn("surprise", array_max(chi_squared)), "surprise"
    )
    return scored.select("term", quantized.alias("weights"))


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted model: the number of training texts per label and each term's per-label weights."""

    class_sizes: dict[str, int]
    terms: DataFrame

    @classmethod
    def train(cls, examples: DataFrame) -> "NaiveBayes":
        """Train on ``(label, terms)`` rows in one pass; ``label`` must have low cardinality.

        Terms are weighted by ``1 / sqrt(text length)``, so that long texts don't dominate a class.
        """
        weight = F.size("terms") ** -0.5
        # Append one null sentinel term per text to count the texts in the same aggregation.
        term = explode(array_append("terms", lit(None).cast("string"))).alias("term")
        counts = stage_to_parquet(
            examples.select("label", weight.alias("weight"), term)
            .groupBy("term", "label")
            .agg(F.sum("weight").alias("uses"), count("*").alias("n"))
        )
        is_term = col("term").isNotNull()
        class_stats = sorted(
            counts.groupBy("label")
            .agg(
                F.sum(when(~is_term, col("n"))).alias("size"),
                F.sum(when(is_term, col("uses")).otherwise(0.0)).alias("uses"),
                F.sum(when(is_term, col("n")).otherwise(0)).alias("n_terms"),
            )
            .collect()
        )
        total_weight = sum(row.uses for row in class_stats) or 1.0
        scale = sum(row.n_terms for row in class_stats) / total_weight
        shares = nested_literal(
            [
                {"label": row.label, "share": row.uses / total_weight}
                for row in class_stats
            ],
            "array<struct<label: string, share: double>>",
        )
        cells = transform(
            shares,
            lambda entry: struct(
                coalesce(try_element_at("by_label", entry["label"]), lit(0.0)).alias(
                    "seen"
                ),
                (col("uses") * entry["share"]).alias("expected"),
            ),
        )
        term_counts = (
            counts.filter(is_term)
            .withColumn("uses", scale * col("uses"))
            .groupBy("term")
            .agg(
                map_from_entries(collect_list(struct("label", "uses"))).alias(
                    "by_label"
                ),
                F.sum("uses").alias("uses"),
            )
        )
        terms = _term_weights(term_counts.select("term", cells.alias("cells")))
        return cls({row.label: row.size for row in class_stats}, terms)

    def save(self, model_dir: str) -> None:
        """Write the model to ``model_dir``."""
        writers.write_table(self.terms, model_dir, "terms")
        files.write_json(
            self.terms.sparkSession, model_dir, "classes.json", self.class_sizes
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "NaiveBayes":
        """Read a saved model."""
        terms = spark.read.schema(_TERMS_SCHEMA).parquet(f"{model_dir}/terms")
        return cls(files.read_json(spark, model_dir, "classes.json"), terms)

    @property
    def commonest_label(self) -> str | None:
        """The majority class, or None if the training set was empty."""
        return max(self.class_sizes, key=self.class_sizes.get, default=None)

    def predict(self, texts: DataFrame) -> DataFrame:
        """Replace ``terms`` with ``predicted`` and ``confidence``.

        The remaining columns must uniquely identify each row.
        """
        if not self.class_sizes:
            raise ValueError("the model was trained on no texts")
        key_columns = [name for name in texts.columns if name != "terms"]
        terms = texts.select(
            *key_columns, posexplode_outer("terms").alias("position", "term")
        )
        log_odds = ", ".join(
            f"ln({size}) + {WEIGHT_UNIT} * coalesce(sum(weights[{index}]), 0)"
            for index, size in enumerate(self.class_sizes.values())
        )
        scored = (
            Lookup(self.terms, ["term"])
            .attach(terms)
            .filter(col("weights").isNotNull() | (coalesce("position", lit(0)) == 0))
            .groupBy(*key_columns)
            .agg(expr(f"array({log_odds})").alias("odds"))
            .withColumn("best", array_max("odds"))
        )
        labels = nested_literal(list(self.class_sizes), "array<string>")
        max_log_odds = col("best")
        normalizer = aggregate(
            "odds", lit(0.0), lambda acc, x: acc + exp(x - max_log_odds)
        )
        return scored.select(
            *key_columns,
            element_at(labels, array_position("odds", max_log_odds).cast("int")).alias(
                "predicted"
            ),
            (1 / normalizer).alias("confidence"),
        )


def compute_accuracy(predictions: DataFrame, baseline_label: str | None) -> DataFrame:
    """Compute model and constant-label baseline accuracy over rows with a non-null ``truth``."""
    truth = col("truth")
    return predictions.filter(truth.isNotNull()).agg(
        count("*").alias("n_tested"),
        avg((col("predicted") == truth).cast("int")).alias("accuracy"),
        avg(truth.eqNullSafe(baseline_label).cast("int")).alias("baseline_accuracy"),
    )
