"""Entity resolution from holder names to companies.

A holder field may list several companies, and a company may appear under many names. Names are first normalised to
keys, which merges spelling variants. Keys are then linked by matching rules, and each connected component is a company.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    expr,
    greatest,
    length,
    lit,
    nullif,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    when,
)

from officine.functions.evaluation import evaluate_once
from officine.functions.text import name_key, to_unaccented_upper, repair_encoding
from officine.operators.graph import connected_components
from officine.operators.joins import lookup_join, union_all
from officine.operators.loading import upsert_history
from officine.operators.parsing import conform_columns
from officine.operators.typos import find_one_edit_pairs
from officine.reports.terms import active_substances, filter_named_holders
from officine.schemas import PRODUCTS
from officine.sources.archive import Archive
from officine.sources.catalogue import Catalogue
from officine.sources.scratch import materialise

# Legal-form and industry terms that do not help distinguish companies.
LEGAL_FORM_WORDS = "AB AG BV GMBH INC LABORATOIRE LABORATOIRES LIMITED LTD NV PLC SA SARL SAS SPA".split()

# A fuzzy match with at most this fraction of the other name's product count is treated as a likely typo.
MAX_TYPO_SHARE = 0.25
# Minimum fraction of a fuzzy match's substances that must also be in the other name's portfolio.
MIN_PORTFOLIO_OVERLAP = 0.5
# Reduction in required overlap per character of a likely typo, since long names are rarely similar by chance.
OVERLAP_PER_LETTER = 1 / 16
# A name with no products left counts as renamed if at least this number and fraction of them moved to one other name.
MIN_RENAMED_PRODUCTS = 3
MIN_RENAMED_SHARE = 0.8


def resolve_holder_companies(catalogue: Catalogue, archive: Archive) -> DataFrame:
    """Map every stored or fetched holder value to the companies it lists. Joint holders get one row per company.

    `member` is the name as spelled in the holder value, and `company` is the company's most used current name.
    `nb_medicaments` is the holder value's product count as of the latest fetch. `evidence` is the member's match
    type: `canonical`, `spelling`, `typo`, `legal form` or `renamed`.
    """
    holdings = materialise(_build_holding_periods(catalogue, archive), "holdings")
    mentions = materialise(_extract_company_mentions(holdings), "mentions")
    links = materialise(_build_parent_links(catalogue, holdings, mentions), "links")
    components = connected_components(links.selectExpr("key AS a", "parent AS b")).toDF(
        "key", "component"
    )
    resolved = lookup_join(
        mentions,
        components.join(links.select("key", "evidence"), "key", "left"),
        ["key"],
    )
    resolved = resolved.withColumn("component", coalesce("component", "key"))
    canonical_names = resolved.groupBy("component").agg(
        expr(
            "min(struct(evidence IS NOT NULL, joint, -holds, -has_held, member, key)) AS best"
        )
    )
    evidence = (
        when(col("member") == col("best.member"), "canonical")
        .when(col("key") == col("best.key"), "spelling")
        .otherwise(col("evidence"))
    )
    return lookup_join(resolved, canonical_names, ["component"]).select(
        "titulaire",
        "member",
        col("best.member").alias("company"),
        evidence.alias("evidence"),
        "joint",
        col("holds").alias("nb_medicaments"),
    )


def _build_holding_periods(catalogue: Catalogue, archive: Archive) -> DataFrame:
    """Return one row per product holding period. `next` is the following holder value, or null if still current.

    Records with missing fields are excluded, since another field may have shifted into the holder column.
    """
    complete_records = archive.kept_lines(archive.usable([PRODUCTS])).filter(
        "size(fields) = file_width"
    )
    fetched = filter_named_holders(
        conform_columns(complete_records, PRODUCTS.layout)
    ).filter("cis IS NOT NULL")
    history = upsert_history(
        filter_named_holders(catalogue.products), fetched, "cis", ["titulaire"]
    )
    return history.selectExpr("cis", "titulaire", "next.titulaire AS next").filter(
        "NOT titulaire <=> next"
    )


def _extract_company_mentions(holdings: DataFrame) -> DataFrame:
    """Return one row per holder value and company, with current (`holds`) and all-time (`has_held`) product counts."""
    holder_counts = holdings.groupBy("titulaire").agg(
        expr("count_if(next IS NULL) AS holds"), expr("count(*) AS has_held")
    )
    names = transform(
        split(repair_encoding(col("titulaire")), ";"), lambda name: trim(name)
    )
    return (
        holder_counts.withColumn(
            "members", evaluate_once(array_distinct(array_remove(names, "")))
        )
        .selectExpr(
            *holder_counts.columns,
            "size(members) > 1 AS joint",
            "explode(members) AS member",
        )
        .withColumn("key", coalesce(nullif(name_key(col("member")), lit("")), "member"))
    )


def _build_parent_links(
    catalogue: Catalogue, holdings: DataFrame, mentions: DataFrame
) -> DataFrame:
    """Link each `key` to at most one `parent`, so that an ambiguous name cannot merge two companies."""
    normalised_name = replace(to_unaccented_upper(col("member")), lit("."))
    stem = regexp_replace(
        normalised_name, rf"\b(?:{'|'.join(LEGAL_FORM_WORDS)})\b|[^A-Z0-9]", ""
    )
    keys = materialise(
        mentions.groupBy("key").agg(
            F.sum("has_held").alias("size"), F.min(stem).alias("stem")
        ),
        "keys",
    )
    sole_holders = mentions.filter("NOT joint").select("titulaire", "key")
    portfolios = lookup_join(holdings, sole_holders, ["titulaire"], "inner")
    links = union_all(
        [
            _confirm_fuzzy_matches(_find_fuzzy_matches(keys), portfolios, catalogue),
            _detect_renames(portfolios, sole_holders),
        ]
    )
    best_link = expr("max(struct(parent_size, parent, evidence)) AS link")
    return links.groupBy("key").agg(best_link).select("key", "link.*")


def _find_fuzzy_matches(keys: DataFrame) -> DataFrame:
    """Pair keys with a larger `parent` that is one edit away or differs only in legal form."""
    typo_pairs = find_one_edit_pairs(keys.drop("stem"), "key").selectExpr(
        "sort_array(array(struct(size_a AS size, key_a AS key), struct(size_b AS size, key_b AS key))) AS pair"
    )
    largest_by_stem = (
        keys.filter("stem != ''")
        .groupBy("stem")
        .agg(expr("max(struct(size, key)) AS larger"))
    )
    legal_form_pairs = lookup_join(keys, largest_by_stem, ["stem"], "inner").filter(
        "key != larger.key"
    )
    return union_all(
        [
            typo_pairs.selectExpr(
                "pair[0].key AS key",
                "pair[0].size AS size",
                "pair[1] AS larger",
                "'typo' AS evidence",
            ),
            legal_form_pairs.selectExpr(
                "key", "size", "larger", "'legal form' AS evidence"
            ),
        ]
    ).selectExpr(
        "key", "size", "larger.key AS parent", "larger.size AS parent_size", "evidence"
    )


def _confirm_fuzzy_matches(
    candidates: DataFrame, portfolios: DataFrame, catalogue: Catalogue
) -> DataFrame:
    """Keep candidates with enough substance overlap with their parent. Likely typos of long names need no overlap."""
    is_likely_typo = col("size") <= col("parent_size") * MAX_TYPO_SHARE
    min_overlap = MIN_PORTFOLIO_OVERLAP - when(
        is_likely_typo, length("key") * OVERLAP_PER_LETTER
    ).otherwise(0)
    pairs = materialise(candidates.withColumn("needed", min_overlap), "look-alikes")
    unconfirmed = pairs.filter("needed > 0")
    products = lookup_join(
        portfolios,
        unconfirmed.selectExpr("explode(array(key, parent)) AS key"),
        ["key"],
        "left_semi",
    )
    substances = lookup_join(
        active_substances(catalogue), products.select("cis", "key"), ["cis"], "inner"
    )
    substances = substances.select("key", "code_substance").distinct()
    parent_substances = substances.selectExpr(
        "key AS parent", "code_substance", "true AS shared"
    )
    overlapping = (
        lookup_join(
            lookup_join(substances, unconfirmed, ["key"], "inner"),
            parent_substances,
            ["parent", "code_substance"],
        )
        .groupBy(*pairs.columns)
        .agg(expr("count_if(shared) / count(*) AS overlap"))
        .filter("overlap >= needed")
    )
    return union_all([pairs.filter("needed <= 0"), overlapping])


def _detect_renames(portfolios: DataFrame, sole_holders: DataFrame) -> DataFrame:
    """Find keys with no current products whose former products nearly all transferred to a single `parent`."""
    transfers = lookup_join(
        portfolios, sole_holders.toDF("next", "parent"), ["next"]
    ).filter("NOT key <=> parent")
    return (
        transfers.groupBy("key", "parent")
        .agg(expr("count(*) AS n"), expr("count_if(next IS NULL) AS kept"))
        .groupBy("key")
        .agg(
            expr("max(struct(n, parent)) AS main"),
            expr("sum(n) AS total"),
            expr("sum(kept) AS kept"),
        )
        .filter("kept = 0 AND main.parent IS NOT NULL")
        .filter(
            col("main.n")
            >= greatest(lit(MIN_RENAMED_PRODUCTS), col("total") * MIN_RENAMED_SHARE)
        )
        .selectExpr(
            "key",
            "main.parent AS parent",
            "main.n AS parent_size",
            "'renamed' AS evidence",
        )
    )
