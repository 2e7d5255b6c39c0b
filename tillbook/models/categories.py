"""Predict a product's category from its name.

The model is a decision list: each unigram and bigram maps to its most frequent category, and the
highest-confidence rule matching a name gives the prediction. The model consists only of counts, so
subtracting a product's own label gives the exact leave-one-out model.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.text import match_key
from tillbook.models.training import PREDICTIONS, report_quality
from tillbook.operators.joins import join_aggregate, union_all
from tillbook.operators.ranking import first_per_group, top_per_group
from tillbook.sources.store import Store

WORD_PATTERN = r"[\p{L}\p{N}]+"

# Pseudocount added to the denominator, so a feature seen only once does not get full confidence.
CONFIDENCE_SMOOTHING = 2

RULE_COLUMNS = ("predicted_category", "votes", "all_votes")


def predict_categories(products: DataFrame) -> DataFrame:
    """Return each named product's normalized `category` and its leave-one-out prediction."""
    named_products = products.select(
        "product_id",
        match_key("product_name").alias("name"),
        match_key("category").alias("category"),
    ).dropna(subset="name")
    features = _extract_name_features(named_products)
    feature_matches = join_aggregate(
        features, _build_category_rules(features), ["clue"]
    )
    # The default rule matches every name and predicts the most frequent category overall.
    # Attach it as a scalar subquery to avoid a join on a single key.
    default_rules = _build_category_rules(
        named_products.withColumn("clue", F.lit(""))
    ).agg(F.collect_list(F.struct(*RULE_COLUMNS)))
    default_matches = named_products.withColumn("rules", default_rules.scalar()).select(
        "*", F.inline_outer("rules")
    )

    votes = F.expr("votes - int(category <=> predicted_category)")
    confidence = votes / (
        F.expr("all_votes - int(category IS NOT NULL)") + CONFIDENCE_SMOOTHING
    )
    candidates = union_all(
        matches.select(
            "product_id",
            "category",
            F.when(votes > 0, F.col("predicted_category")).alias("predicted_category"),
            confidence.alias("reliability"),
        )
        for matches in (feature_matches, default_matches)
    )
    predictions = first_per_group(
        candidates, ["product_id"], [F.desc("reliability"), "predicted_category"]
    )
    return predictions.drop("reliability")


def train_category_model(store: Store, products: DataFrame) -> DataFrame:
    """Publish and return category predictions, recording their accuracy on labelled products."""
    with store.publish() as draft:
        draft.replace(PREDICTIONS, predict_categories(products))
        labelled = draft.read(PREDICTIONS).dropna(subset="category")
        metrics = labelled.selectExpr(
            "count(*) AS labelled",
            "avg(int(category <=> predicted_category)) AS accuracy",
        )
        report_quality(draft, metrics.first().asDict())
    return draft.read(PREDICTIONS)


def _extract_name_features(products: DataFrame) -> DataFrame:
    bigrams = F.expr("transform(words, (word, i) -> word || ' ' || get(words, i + 1))")
    ngrams = F.array_distinct(F.concat("words", bigrams))
    return (
        products.withColumn(
            "words", F.regexp_extract_all("name", F.lit(WORD_PATTERN), 0)
        )
        .select("product_id", "category", F.explode(ngrams).alias("clue"))
        .dropna(subset="clue")
    )


def _build_category_rules(features: DataFrame) -> DataFrame:
    """Return each feature's top two categories. No other can rank first under leave-one-out."""
    counts = (
        features.dropna(subset="category")
        .groupBy("clue", F.col("category").alias("predicted_category"))
        .agg(F.count("*").alias("votes"))
    )
    top_categories = top_per_group(
        counts, ["clue"], [F.desc("votes"), "predicted_category"], 2
    )
    return top_categories.join(
        counts.groupBy("clue").agg(F.sum("votes").alias("all_votes")), "clue"
    )
