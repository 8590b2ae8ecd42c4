"""Predict a pack's reimbursement rate and price, to impute missing values and check listed ones.

The train/test split is by product, so accuracy on held-out rows reflects performance on unseen products.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    concat,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    lower,
    nullif,
    regexp_extract_all,
    sequence,
    transform,
)

from officine.functions.values import price, rate_pct
from officine.models.learning import (
    classify,
    is_held_out,
    categorical_tokens,
    training_rows,
)
from officine.operators.joins import lookup_join
from officine.reports.terms import active_components
from officine.sources.catalogue import Catalogue
from officine.sources.scratch import materialise

PRODUCT_FEATURES = ("forme_pharma", "voies_admin", "type_amm", "surveillance_renforcee")
LOWEST_PRICE, HIGHEST_PRICE = 0.01, 1e9
# Caps the pack size so it stays finite when a label contains a code or a very long run of digits.
MAX_UNITS = 1e12


def _join_packs_to_products(catalogue: Catalogue, products: DataFrame) -> DataFrame:
    """Inner-join packs with a non-null `cip13` to `products`, adding the `held_out` flag."""
    packs = catalogue.packs.filter("cip13 IS NOT NULL").withColumn(
        "held_out", is_held_out(col("cis"))
    )
    return lookup_join(packs, products, ["cis"], "inner")


def _hashed_tokens(child_df: DataFrame, buckets: int, *features: str) -> DataFrame:
    """Hash the features of each product's child rows into `hashed`, an array of at most `buckets` distinct tokens."""
    hashes = array(
        *(
            expr(f"pmod(xxhash64({index}, {name}), {buckets})")
            for index, name in enumerate(features)
        )
    )
    tokens = collect_set("bucket").cast("array<string>")
    return (
        child_df.select("cis", explode(hashes).alias("bucket"))
        .groupBy("cis")
        .agg(tokens.alias("hashed"))
    )


def _product_tokens() -> Column:
    return concat(
        categorical_tokens(*PRODUCT_FEATURES), coalesce("hashed", array(lit("none")))
    )


def _extract_all_matches(column: str, pattern: str) -> Column:
    return regexp_extract_all(lower(coalesce(column, lit(""))), lit(pattern), 0)


def predict_reimbursement_rate(catalogue: Catalogue, buckets: int = 2**16) -> DataFrame:
    """Return each pack's actual rate and the rate predicted from its product's form, route, procedure and substances."""
    substances = _hashed_tokens(
        active_components(catalogue),
        buckets,
        "code_substance",
        "code_substance, dosage",
    )
    products = catalogue.products.filter("cis IS NOT NULL").select(
        "cis", *PRODUCT_FEATURES
    )
    examples = _join_packs_to_products(
        catalogue, products.join(substances, "cis", "left")
    ).select(
        "cip13",
        "cis",
        "held_out",
        rate_pct(col("taux_remboursement")).alias("actual_rate"),
        _product_tokens().alias("tokens"),
    )
    return classify(
        materialise(examples, "examples"), "actual_rate", "predicted_rate", buckets
    ).drop("tokens")


def predict_pack_price(catalogue: Catalogue, buckets: int = 2**16) -> DataFrame:
    """Return each pack's actual price and its predicted price, rounded to the cent.

    The model is a ridge regression on log price. Its features are the pack size (the product of the numbers in the
    label), the words of the label and product name, the product attributes, and each generic group with the product's
    role in it. Feature hashing keeps the model size fixed. The reimbursement rate is deliberately excluded: a pack
    with no price usually has no rate either.
    """
    roles = _hashed_tokens(
        catalogue.memberships,
        buckets,
        "id_groupe",
        "type_generique",
        "id_groupe, type_generique",
    )
    products = catalogue.products.filter("cis IS NOT NULL").select(
        "cis", "denomination", *PRODUCT_FEATURES
    )
    name_words, label_words = (
        _extract_all_matches(column, r"[\p{L}\p{N}]+")
        for column in ("denomination", "libelle")
    )
    label_tokens = transform(label_words, lambda word: concat(lit("libelle="), word))
    numbers = _extract_all_matches("libelle", "[1-9][0-9]*").cast("array<double>")
    log_units = aggregate(numbers, lit(0.0), lambda total, number: total + log(number))
    # Thermometer encoding: one token per size threshold reached, so similar sizes share most of their tokens.
    size_bins = sequence(
        lit(0), (4 * least(log_units, log(lit(MAX_UNITS)))).cast("int")
    )
    size_tokens = transform(size_bins, lambda size_bin: concat(lit("size>="), size_bin))
    examples = _join_packs_to_products(
        catalogue, products.join(roles, "cis", "left")
    ).select(
        "cip13",
        "cis",
        "held_out",
        nullif(price(col("prix_sans_honoraires")), lit(0)).alias("actual_price"),
        concat(_product_tokens(), name_words, label_tokens, size_tokens).alias(
            "tokens"
        ),
    )
    hasher = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=buckets, binary=True
    )
    features = hasher.transform(materialise(examples, "examples"))
    training = training_rows(features, "actual_price").withColumn(
        "label", log("actual_price")
    )
    if training.isEmpty():
        scored = features.withColumn("predicted_price", lit(None).cast("double"))
    else:
        model = LinearRegression(regParam=0.1, maxIter=15, solver="l-bfgs").fit(
            training
        )
        clipped_price = greatest(
            least(exp("prediction"), lit(HIGHEST_PRICE)), lit(LOWEST_PRICE)
        )
        scored = model.transform(features).withColumn(
            "predicted_price", F.round(clipped_price, 2)
        )
    return scored.select("cip13", "cis", "held_out", "actual_price", "predicted_price")
