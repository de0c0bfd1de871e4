"""Predict a company's sector from the tags that it reports.

The model is multinomial naive Bayes over each company's distinct tags. Custom tags make the
vocabulary grow with the data, so the model is joined as a table and never collected to the driver.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    log,
    log1p,
    map_from_entries,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from filinglake.analytics.filings import join_filer_info
from filinglake.analytics.industries import sic_to_sector
from filinglake.operators.skew import salted_join
from filinglake.scratch import materialize

# Companies whose cik is a multiple of this are held out of training for evaluation.
HOLDOUT_MODULUS = 5

SMOOTHING = 0.5

# A tag used by only one company does not generalize to its sector.
MIN_COMPANIES_PER_TAG = 2


def impute_sectors(
    num: DataFrame, sub: DataFrame, min_companies_per_tag: int = MIN_COMPANIES_PER_TAG
) -> DataFrame:
    """Return a ``predicted_sector`` for each company in the ``unknown`` or ``holdout`` subset.

    The vocabulary contains the tags reported by at least ``min_companies_per_tag`` training
    companies; 1 keeps all tags. A company with no tag in the vocabulary gets the majority sector.
    """
    subset = (
        when(col("known_sector").isNull(), "unknown")
        .when(col("cik") % HOLDOUT_MODULUS == 0, "holdout")
        .otherwise("training")
    )
    companies = (
        sub.filter(col("cik").isNotNull())
        .groupBy("cik")
        .agg(sic_to_sector(F.max("sic")).alias("known_sector"))
        .select("cik", subset.alias("subset"), "known_sector")
    )
    filing_tags = join_filer_info(
        num.filter(col("tag").isNotNull()).select("adsh", "tag"), sub
    )
    distinct_tags = materialize(
        filing_tags.select("cik", "tag").distinct(), "company-tags"
    )
    company_tags = salted_join(distinct_tags, companies, ["cik"])

    is_training = col("subset") == "training"
    priors = (
        companies.filter(is_training)
        .groupBy(col("known_sector").alias("sector"))
        .count()
    )
    model = materialize(
        _count_companies_per_tag(
            company_tags.filter(is_training), min_companies_per_tag
        ),
        "sector-model",
    )
    predictions = _predict_top_sectors(
        company_tags.filter(~is_training).select("cik", "tag"), model, priors
    )
    majority_sector = priors.agg(F.max(struct("count", "sector"))["sector"]).scalar()
    return (
        companies.filter(~is_training)
        .join(predictions, "cik", "left")
        .select(
            *companies.columns,
            coalesce("sector", majority_sector).alias("predicted_sector")
        )
    )


def holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of holdout companies and the prediction accuracy on them."""
    is_correct = col("predicted_sector").eqNullSafe(col("known_sector"))
    return predictions.filter(col("subset") == "holdout").agg(
        count("*").alias("n_holdout"), avg(is_correct.cast("double")).alias("accuracy")
    )


def _count_companies_per_tag(train_df: DataFrame, min_companies: int) -> DataFrame:
    """Count companies by sector (``users``) for each tag used by at least ``min_companies``."""
    return (
        train_df.groupBy("tag", col("known_sector").alias("sector"))
        .agg(count("*").alias("n_users"))
        .groupBy("tag")
        .agg(
            collect_list(struct("sector", "n_users")).alias("users"),
            F.sum("n_users").alias("n_companies"),
        )
        .filter(col("n_companies") >= min_companies)
        .drop("n_companies")
    )


def _predict_top_sectors(
    company_tags: DataFrame, model: DataFrame, priors: DataFrame
) -> DataFrame:
    """Return each company's most likely ``sector``, scoring all of the few seen in training.

    Every tag first gets the smoothed log-likelihood of a zero count (``charge``), and a correction
    (``credit``) is added for tags observed in the sector. This keeps the computation sparse: only
    the (tag, sector) pairs seen in training are generated.
    """
    vocabulary_size = model.agg(count("*")).scalar()
    sectors = (
        model.select(inline("users"))
        .groupBy("sector")
        .agg(F.sum("n_users").alias("n_mentions"))
        .join(priors, "sector", "right")
        .fillna(0, ["n_mentions"])
        .select(
            "sector",
            log("count").alias("prior"),
            (-log(col("n_mentions") / SMOOTHING + vocabulary_size)).alias("charge"),
        )
    )
    matched_tags = salted_join(company_tags, model, ["tag"])
    score_terms = (
        matched_tags.select("cik", inline("users"))
        .groupBy("cik", "sector")
        .agg(F.sum(log1p(col("n_users") / SMOOTHING)).alias("credit"))
        .groupBy("cik")
        .agg(
            map_from_entries(collect_list(struct("sector", "credit"))).alias("credits")
        )
        .join(matched_tags.groupBy("cik").agg(count("*").alias("n_known")), "cik")
        .withColumn(
            "sectors", sectors.agg(collect_list(struct(sectors.columns))).scalar()
        )
    )

    def score_sector(candidate: Column) -> Column:
        correction = zeroifnull(try_element_at("credits", candidate["sector"]))
        score = candidate["prior"] + col("n_known") * candidate["charge"] + correction
        return struct(
            F.round(score, 9).alias("score"), candidate["sector"].alias("sector")
        )

    best = array_max(transform("sectors", score_sector))
    return score_terms.select("cik", best["sector"].alias("sector"))
