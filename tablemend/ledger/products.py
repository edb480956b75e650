"""Suggest products for invoice lines that have none and so would get no due date from the ledger repair.

The model is a decision list (Rivest 1987, Yarowsky 1994). Each feature of a line, such as a word in its label or
its account and price, predicts the product it most often co-occurs with, and the highest-confidence prediction is used.
The model is a table with one row per feature, so training takes two aggregations and scoring one many-to-one join,
regardless of the number of products. It is computed entirely from counts, which makes it deterministic.
"""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.functions.predicates import is_true
from tablemend.ledger.terms import LOCK_DATE, is_customer_entry, is_product_line
from tablemend.operators.joins import last_per_key, lookup
from tablemend.sources.schemas import MOVES, MOVE_LINES
from tablemend.sources.scratch import materialize
from tablemend.sources.snapshot import Source
from tablemend.sources.working_copy import editing

log = logging.getLogger(__name__)

PRODUCT_MODEL = "product_model"
PRODUCT_SUGGESTIONS = "product_suggestions"
PRODUCT_ACCURACY = "product_accuracy"

FEATURE_COLUMNS = ("name", "account_id", "price_subtotal")

# Pseudocount added to the confidence denominator so that rare features score lower than frequent ones.
CONFIDENCE_SMOOTHING = 1


def explode_features(lines: DataFrame) -> DataFrame:
    """Return one row per line and distinct feature hash (``clue``), including a default feature shared by all lines."""
    words = F.col("_words")
    account = F.col("account_id")
    price = F.abs("price_subtotal")

    def hash_feature(feature_type: str, *parts: Column) -> Column:
        return F.xxhash64(F.lit(feature_type), *parts)

    def build_word_features(word: Column, index: Column) -> Column:
        return F.array(
            hash_feature("word", word),
            hash_feature("word pair", word, F.get(words, index + 1)),
            hash_feature("word and account", word, account),
            hash_feature("word and price", word, price),
        )

    line_features = F.array(
        hash_feature("any line"),
        hash_feature("account", account),
        hash_feature("price", price),
        hash_feature("account and price", account, price),
        hash_feature("everything", words, account, price),
    )
    label = F.lower(F.coalesce("name", F.lit("")))
    return (
        lines.withColumn(
            "_words", F.regexp_extract_all(label, F.lit(r"[\p{L}\p{N}]+"), 0)
        )
        .withColumn(
            "clue",
            F.explode(
                F.array_union(
                    line_features, F.flatten(F.transform(words, build_word_features))
                )
            ),
        )
        .drop("_words")
    )


def train_product_model(lines: DataFrame) -> DataFrame:
    """Learn (clue, product_id, confidence) from lines that have a product. Identical lines are pre-aggregated."""
    examples = lines.groupBy(*FEATURE_COLUMNS, "product_id").count()
    feature_counts = (
        explode_features(examples)
        .groupBy("clue", "product_id")
        .agg(F.sum("count").alias("votes"))
    )
    return feature_counts.groupBy("clue").agg(
        F.max(F.struct("votes", "product_id"))["product_id"].alias("product_id"),
        (F.max("votes") / (F.sum("votes") + CONFIDENCE_SMOOTHING)).alias("confidence"),
    )


def predict_products(lines: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``suggested_product_id`` and ``confidence``. Lines with identical features are scored only once."""
    lines = lines.withColumn(
        "digest", F.unhex(F.sha2(F.to_json(F.struct(*FEATURE_COLUMNS)), 256))
    )
    features = explode_features(
        lines.select("digest", *FEATURE_COLUMNS).distinct()
    ).select("digest", "clue")
    candidates = lookup(features, model, "clue", "inner").drop("clue")
    predictions = last_per_key(candidates, "digest", ["confidence", "product_id"])
    return lookup(
        lines,
        predictions.withColumnRenamed("product_id", "suggested_product_id"),
        "digest",
    ).drop("digest")


def suggest_missing_products(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    train_until: date = LOCK_DATE,
) -> DataFrame:
    """Suggest a product for each customer invoice line without one. The ledger itself is not modified.

    The model is trained on entries dated up to ``train_until``. The remaining lines that have a product form the
    holdout set: they are scored with the role ``test`` and used to compute the reported accuracy.
    """
    with editing(spark, source, target) as db:
        invoices = db[MOVES].filter(is_customer_entry()).select("id", "date")
        lines = lookup(
            db[MOVE_LINES].filter(is_product_line()),
            invoices,
            {"move_id": "id"},
            "inner",
        )
        has_product = F.col("product_id").isNotNull()
        is_training = F.col("training")
        lines = lines.withColumn(
            "training", has_product & is_true(F.col("date") <= train_until)
        )
        lines = materialize(
            lines.select("id", *FEATURE_COLUMNS, "product_id", is_training)
        )
        db.write_report(PRODUCT_MODEL, train_product_model(lines.filter(is_training)))

        scored = predict_products(lines.filter(~is_training), db.report(PRODUCT_MODEL))
        role = F.when(has_product, "test").otherwise("missing").alias("role")
        scored = scored.select(
            "id", role, "suggested_product_id", "confidence", "product_id"
        )
        db.write_report(PRODUCT_SUGGESTIONS, scored)

        suggestions = db.report(PRODUCT_SUGGESTIONS)
        correct_count = F.count_if(F.col("suggested_product_id") == F.col("product_id"))
        test_count = F.count("product_id")
        accuracy = suggestions.agg(
            test_count.alias("test_lines"),
            F.try_divide(correct_count, test_count).alias("accuracy"),
        )
        db.write_report(PRODUCT_ACCURACY, accuracy)
        log.info(
            "product suggestions: %s", db.report(PRODUCT_ACCURACY).first().asDict()
        )
    return suggestions.drop("product_id")
