"""Tests for the ML models: held-out accuracy, label leakage and recovery of known patterns in synthetic data."""

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import expr

from officine import Catalogue, open_catalogue
from officine.models import opinions, packs, segments, topics
from officine.plans import learning
from officine.schemas import PRODUCTS
from tests.helpers import (
    make_archive_tables,
    make_catalogue,
    make_feed_line,
    query_rows,
    read_rows,
    rows,
    write_tables,
)

KNOWN_PACKS_SQL = (
    "FROM presentations SEMI JOIN specialites USING (cis) WHERE cip13 IS NOT NULL"
)


def split(predictions_df):
    """Return the training labels and the held-out (label, prediction) pairs."""
    labelled = [row[-3:] for row in rows(predictions_df) if row[-2] is not None]
    return [label for held_out, label, _ in labelled if not held_out], [
        row[1:] for row in labelled if row[0]
    ]


@pytest.mark.parametrize(
    ("plan", "margin"),
    [
        (learning.predict_reimbursement_rate, 0.15),
        (learning.classify_benefit_opinions, 0.25),
    ],
)
def test_classifiers_beat_majority_class_baseline(spark, sample_dir, plan, margin):
    train_labels, held_out = split(plan(spark, sample_dir))
    majority_class = statistics.mode(train_labels)
    assert len(held_out) > 200 and {predicted for _, predicted in held_out} <= set(
        train_labels
    )
    assert (
        statistics.mean(
            (actual == predicted) - (actual == majority_class)
            for actual, predicted in held_out
        )
        > margin
    )


def test_price_model_beats_mean_baseline(spark, sample_dir):
    train_labels, held_out = split(learning.predict_pack_price(spark, sample_dir))
    actual, predicted = np.log(np.array(held_out, dtype=float)).T
    mean_log_price = statistics.fmean(map(math.log, train_labels))
    assert np.linalg.norm(actual - predicted) < 0.6 * np.linalg.norm(
        actual - mean_log_price
    )


@pytest.mark.parametrize(
    ("model", "table", "code", "column", "value"),
    [
        (
            packs.predict_reimbursement_rate,
            "presentations",
            "cis",
            "taux_remboursement",
            "7%",
        ),
        (
            packs.predict_pack_price,
            "presentations",
            "cis",
            "prix_sans_honoraires",
            "9999,00",
        ),
        (
            opinions.classify_benefit_opinions,
            "smr",
            "code_dossier_has",
            "valeur_smr",
            "Majeur",
        ),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, sample_dir, model, table, code, column, value
):
    original = open_catalogue(spark, sample_dir)
    relabelled_df = original[table].withColumn(
        column, expr(f"IF({code} RLIKE '[01]$', '{value}', {column})")
    )
    altered = Catalogue(
        spark, lambda name: relabelled_df if name == table else original[name]
    )
    before, after = (
        {row[0]: row[-1] for row in rows(model(catalogue))}
        for catalogue in (original, altered)
    )
    assert before == after


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        (
            learning.predict_reimbursement_rate,
            f"SELECT cip13, cis, cis[-1] IN ('0', '1') {KNOWN_PACKS_SQL}",
        ),
        (
            learning.predict_pack_price,
            f"SELECT cip13, cis, cis[-1] IN ('0', '1') {KNOWN_PACKS_SQL}",
        ),
        (
            learning.classify_benefit_opinions,
            "SELECT id, coalesce(code_dossier_has[-1] IN ('0', '1'), false) FROM smr WHERE libelle_smr <> ''",
        ),
    ],
)
def test_every_edge_case_row_gets_a_prediction(spark, awkward_dir, plan, sql):
    result = rows(plan(spark, awkward_dir))
    assert sorted(row[:-2] for row in result) == sorted(query_rows(awkward_dir, sql))
    assert all(row[-1] for row in result)


@pytest.mark.parametrize("training_rows", [0, 1])
def test_empty_training_set_predicts_null_and_single_row_predicts_its_label(
    spark, training_rows
):
    codes = ["10", "12"][: training_rows + 1]
    catalogue = make_catalogue(
        spark,
        specialites=[{"cis": code} for code in codes],
        presentations=[
            {
                "cip13": code,
                "cis": code,
                "taux_remboursement": f"{code}%",
                "prix_sans_honoraires": f"{code},00",
            }
            for code in codes
        ],
        smr=[
            {"code_dossier_has": code, "valeur_smr": "Faible", "libelle_smr": "?"}
            for code in codes
        ],
    )
    labels = {
        packs.predict_reimbursement_rate: 12,
        packs.predict_pack_price: 12.0,
        opinions.classify_benefit_opinions: "Faible",
    }
    for model, label in labels.items():
        assert {row[-1] for row in rows(model(catalogue))} == {
            label if training_rows else None
        }


def test_models_learn_rates_and_prices_by_form_and_impute_missing_values(spark):
    labels_by_form = {"sirop": (30, 2), "injectable": (100, 200), None: (65, 20)}
    products = [
        {"cis": str(i), "forme_pharma": list(labels_by_form)[i % 3]} for i in range(300)
    ]
    ground_truth = [
        (product["cis"], *labels_by_form[product["forme_pharma"]])
        for product in products
    ]
    presentations = [
        {
            "cip13": cis,
            "cis": cis,
            "taux_remboursement": f"{rate} %",
            "prix_sans_honoraires": f"{price},00",
        }
        for cis, rate, price in ground_truth[:270]
    ]
    presentations += [
        {"cip13": cis, "cis": cis, "prix_sans_honoraires": "prix libre"}
        for cis, _, _ in ground_truth[270:]
    ]
    catalogue = make_catalogue(spark, specialites=products, presentations=presentations)
    predicted_rates = dict(
        rows(
            packs.predict_reimbursement_rate(catalogue).select("cis", "predicted_rate")
        )
    )
    predicted_prices = dict(
        rows(packs.predict_pack_price(catalogue).select("cis", "predicted_price"))
    )
    assert predicted_rates == {cis: rate for cis, rate, _ in ground_truth}
    assert predicted_prices == pytest.approx(
        {cis: price for cis, _, price in ground_truth}, rel=0.15
    )


def test_rate_model_learns_from_second_substance(spark):
    rates = {str(i): (15, 65, 100)[i % 3] for i in range(300)}
    catalogue = make_catalogue(
        spark,
        specialites=[{"cis": cis} for cis in rates],
        presentations=[
            {"cip13": cis, "cis": cis, "taux_remboursement": f"{rate}%"}
            for cis, rate in rates.items()
        ],
        compositions=[
            {"cis": cis, "code_substance": code, "nature_composant": "SA"}
            for cis, rate in rates.items()
            for code in ("in all", str(rate))
        ],
    )
    assert (
        dict(
            rows(
                packs.predict_reimbursement_rate(catalogue).select(
                    "cis", "predicted_rate"
                )
            )
        )
        == rates
    )


@pytest.mark.parametrize(
    "cause",
    ["a later word", "a later number", "a second group", "the role in a second group"],
)
def test_price_model_learns_signal_at_any_input_position(spark, cause):
    prices = {str(i): (2, 20, 200)[i % 3] for i in range(300)}

    def get_feature_value(feature, cis):
        return prices[cis] if feature == cause else 1

    memberships = [
        {"cis": cis, "id_groupe": f"G{n}", "type_generique": "0"}
        for cis in prices
        for n in range(9)
    ]
    memberships += [
        {
            "cis": cis,
            "id_groupe": f"{get_feature_value('a second group', cis)}",
            "type_generique": f"{role}",
        }
        for cis in prices
        for role in [get_feature_value("the role in a second group", cis)]
    ]
    catalogue = make_catalogue(
        spark,
        specialites=[
            {
                "cis": cis,
                "denomination": f"SAME NAME{get_feature_value('a later word', cis)}",
            }
            for cis in prices
        ],
        presentations=[
            {
                "cip13": cis,
                "cis": cis,
                "libelle": f"1 x {units}",
                "prix_sans_honoraires": f"{prices[cis]},00",
            }
            for cis in prices
            for units in [get_feature_value("a later number", cis)]
        ],
        generiques=memberships,
    )
    predicted = dict(
        rows(packs.predict_pack_price(catalogue).select("cis", "predicted_price"))
    )
    assert predicted == pytest.approx(prices, rel=0.15)


def test_grade_classifier_uses_full_text_and_ignores_case(spark):
    filler = "texte " * 10_000
    examples = [
        ("D2", "Faible", "gain faible"),
        ("D2", "Majeur", "gain décisif"),
        ("D2", "Faible", "gain faible"),
    ]
    examples += [
        ("D0", None, filler + "gain décisif"),
        ("D0", None, filler.upper() + "GAIN DéCISIF"),
    ]
    smr = [
        dict(zip(("code_dossier_has", "valeur_smr", "libelle_smr"), row))
        for row in examples
    ]
    predictions_df = opinions.classify_benefit_opinions(make_catalogue(spark, smr=smr))
    assert (
        rows(predictions_df.filter("held_out").select("predicted_grade"))
        == [("Majeur",)] * 2
    )


@pytest.mark.parametrize(
    "plan",
    [
        learning.predict_reimbursement_rate,
        learning.predict_pack_price,
        learning.classify_benefit_opinions,
        learning.assessment_topics,
        learning.holder_segments,
        learning.closest_competitors,
        learning.resolve_holder_companies,
    ],
)
def test_empty_input_returns_empty_result_with_same_schema(
    spark, empty_dir, awkward_dir, plan
):
    empty_df = plan(spark, empty_dir)
    populated_df = plan(spark, awkward_dir)
    assert rows(empty_df) == [] and rows(populated_df) != []
    assert empty_df.dtypes == populated_df.dtypes


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_segments_are_compact_and_profiles_match_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = """
        SELECT titulaire, count(*) AS n, count(*) FILTER (etat_commercialisation = 'Commercialisée') / n,
            count(*) FILTER (cis IN (SELECT cis FROM generiques)) / n,
            count(*) FILTER (cis IN (SELECT cis FROM presentations WHERE taux_remboursement <> '')) / n,
            count(*) FILTER (cis IN (SELECT cis FROM alertes)) / n
        FROM specialites WHERE titulaire <> '' AND cis IS NOT NULL GROUP BY titulaire HAVING n >= 3
    """
    result = sorted(rows(learning.holder_segments(spark, data_dir)))
    assert [row[:-1] for row in result] == sorted(query_rows(data_dir, sql))
    points = np.array([row[2:6] for row in result])
    segment_ids, labels = np.unique([row[6] for row in result], return_inverse=True)
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(len(segment_ids))]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), labels]
    assert set(segment_ids) <= set(range(5))
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12).mean() >= 0.98
    assert (
        assigned_sq_distances.sum() <= 0.6 * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("profiles", [1, 2])
def test_fewer_profiles_than_segments(spark, profiles):
    products = [
        {"cis": f"{holder}{i}", "titulaire": holder}
        for holder in "ABC"
        for i in range(3)
    ]
    catalogue = make_catalogue(
        spark, specialites=products, alertes=[{"cis": "C0"}] * (profiles - 1)
    )
    segment_by_holder = dict(
        rows(segments.holder_segments(catalogue).select("titulaire", "segment"))
    )
    assert (
        segment_by_holder["A"] == segment_by_holder["B"]
        and len(set(segment_by_holder.values())) == profiles
    )


@pytest.mark.parametrize("folder", ["large_sample_dir", "awkward_dir"])
def test_closest_competitors_have_exact_jaccard_scores_and_are_near_optimal(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    sql = """
        SELECT titulaire, list(DISTINCT code_substance) AS codes FROM specialites JOIN compositions USING (cis)
        WHERE titulaire <> '' AND nature_composant = 'SA' AND code_substance IS NOT NULL
        GROUP BY titulaire HAVING len(codes) >= 5
    """
    substances_by_holder = {
        holder: set(codes) for holder, codes in query_rows(data_dir, sql)
    }

    def jaccard(left, right):
        shared_count = len(substances_by_holder[left] & substances_by_holder[right])
        return shared_count / (
            len(substances_by_holder[left])
            + len(substances_by_holder[right])
            - shared_count
        )

    matches_by_holder = defaultdict(list)
    for holder, competitor, rank, shared_count, similarity in rows(
        learning.closest_competitors(spark, data_dir)
    ):
        assert holder != competitor and similarity == jaccard(holder, competitor) > 0
        assert shared_count == len(
            substances_by_holder[holder] & substances_by_holder[competitor]
        )
        matches_by_holder[holder].append((-similarity, competitor, rank))
    assert all(
        [rank for *_, rank in sorted(matches)] == [1, 2, 3, 4, 5][: len(matches)]
        for matches in matches_by_holder.values()
    )
    optimal_score = sum(
        sum(
            sorted(
                jaccard(left, right) for right in substances_by_holder if right != left
            )[-5:]
        )
        for left in substances_by_holder
    )
    assert (
        -sum(match[0] for matches in matches_by_holder.values() for match in matches)
        >= 0.97 * optimal_score
    )


def test_topic_model_separates_synthetic_topics(spark):
    # Synthetic opinions: each samples its phrases from one of two topics.
    topic_phrases = [
        [
            "toxicité rénale",
            "atteinte hépatique",
            "arrêt prématuré",
            "risque cardiaque",
        ],
        [
            "survie globale",
            "rémission complète",
            "réponse durable",
            "bénéfice clinique",
        ],
    ]
    rng = random.Random(3)
    texts = [
        f"N{i} : " + " et une ".join(rng.sample(topic_phrases[i % 2], 3))
        for i in range(200)
    ]
    texts += [f"Dossier {i}" for i in range(500)]
    smr = [{"libelle_smr": text} for text in texts]
    catalogue = make_catalogue(spark, smr=smr, asmr=[{"libelle_asmr": texts[0]}, {}])
    assignments = topics.assessment_topics(catalogue).collect()
    assert len(assignments) == len(texts) + 1
    for row in assignments:
        if row.id <= 200:
            assert (set(row.topic_terms), row.weight) == (
                set(topic_phrases[(row.id - 1) % 2]),
                1,
            )
        else:
            assert row.topic_id is None


def test_topic_model_recovers_hundreds_of_topics_despite_one_dominant_topic(spark):
    # Synthetic opinions with a generated vocabulary, plus one very long opinion covering every topic.
    def make_phrase(topic, phrase_index):
        stem = f"{topic:03}{phrase_index}".translate(
            str.maketrans("0123456789", "bcdfghjklm")
        )
        return f"{stem}a {stem}o"

    true_topics = [*range(400)] * 8 + [400] * 1600
    texts = [
        f"N{doc_index} : "
        + " et ".join(
            make_phrase(topic, i) for i in range(4) if i != doc_index // 400 % 4
        )
        for doc_index, topic in enumerate(true_topics)
    ]
    all_topics_text = ". ".join(
        make_phrase(topic, i) for topic in range(401) for i in range(4)
    )
    catalogue = make_catalogue(
        spark,
        smr=[{"libelle_smr": text} for text in texts],
        asmr=[{"libelle_asmr": all_topics_text}],
    )
    assignments = (
        topics.assessment_topics(catalogue).filter("table_name = 'smr'").collect()
    )
    assert len(assignments) == len(texts) and {
        row.topic_id for row in assignments
    } == set(range(1, 402))
    assert len({(true_topics[row.id - 1], row.topic_id) for row in assignments}) == 401


def test_unsupervised_topics_align_with_grades(spark, sample_dir):
    grades = {row["id"]: row["valeur_smr"] for row in read_rows(sample_dir, "smr")}
    assignments_df = learning.assessment_topics(spark, sample_dir).filter(
        "table_name = 'smr' AND topic_id <= 4 AND weight > 0.5"
    )
    grade_counts_by_topic = defaultdict(Counter)
    for assignment in assignments_df.collect():
        grade_counts_by_topic[assignment.topic_id][grades[assignment.id]] += 1
    top_grades = [
        (*counts.most_common(1)[0], counts.total())
        for counts in grade_counts_by_topic.values()
    ]
    assert len({grade for grade, _, _ in top_grades}) == 4
    assert all(count > total / 2 for _, count, total in top_grades)


def test_entity_resolution_merges_companies_only_with_evidence(spark, tmp_path):
    # Synthetic holders, with deliberate misspellings and one name in the wrong encoding.
    portfolios = {
        "HÉLIANTHE SANTÉ": "a" * 12,
        "Helianthe Sante.": "a",
        "HÃ\x89LIANTHE SANTÃ\x89": "a",
        "HÉLANTHE SANTÉ": "z",
        "LABORATOIRES HÉLIANTHE SANTÉ, S.A.": "a" * 8,
        "HÉLIANTHE SANTÉ;VERVEINE": "b",
        "MARJOLAINE BIO": "c" * 6,
        "MARJOLEINE BIO": "d" * 5,
        "ANCIEN NOM": "e" * 4,
        "VENDEUR": "f" * 8,
        "VERVEINE": "g" * 2,
    }
    holder_substances = [
        (holder, code) for holder, codes in portfolios.items() for code in codes
    ]
    products = [
        {"cis": str(i), "titulaire": holder}
        for i, (holder, _) in enumerate(holder_substances)
    ]

    def make_transfer_lines(old_holder, new_holder):
        return [
            make_feed_line(PRODUCTS, cis=row["cis"], titulaire=new_holder)
            for row in products
            if row["titulaire"] == old_holder
        ]

    lines = (
        make_transfer_lines("ANCIEN NOM", "NOUVEAU NOM")
        + make_transfer_lines("VENDEUR", "VERVEINE")[:7]
    )
    data_dir = write_tables(
        tmp_path,
        specialites=products,
        compositions=[
            {"cis": str(i), "code_substance": code, "nature_composant": "SA"}
            for i, (_, code) in enumerate(holder_substances)
        ],
        **make_archive_tables(("specialites", datetime(2025, 6, 1), 200, lines)),
    )
    assert set(
        rows(learning.resolve_holder_companies(spark, data_dir).drop("member"))
    ) == {
        ("HÉLIANTHE SANTÉ", "HÉLIANTHE SANTÉ", "canonical", False, 12),
        ("Helianthe Sante.", "HÉLIANTHE SANTÉ", "spelling", False, 1),
        ("HÃ\x89LIANTHE SANTÃ\x89", "HÉLIANTHE SANTÉ", "canonical", False, 1),
        ("HÉLANTHE SANTÉ", "HÉLIANTHE SANTÉ", "typo", False, 1),
        (
            "LABORATOIRES HÉLIANTHE SANTÉ, S.A.",
            "HÉLIANTHE SANTÉ",
            "legal form",
            False,
            8,
        ),
        ("HÉLIANTHE SANTÉ;VERVEINE", "HÉLIANTHE SANTÉ", "canonical", True, 1),
        ("HÉLIANTHE SANTÉ;VERVEINE", "VERVEINE", "canonical", True, 1),
        ("MARJOLAINE BIO", "MARJOLAINE BIO", "canonical", False, 6),
        ("MARJOLEINE BIO", "MARJOLEINE BIO", "canonical", False, 5),
        ("ANCIEN NOM", "NOUVEAU NOM", "renamed", False, 0),
        ("NOUVEAU NOM", "NOUVEAU NOM", "canonical", False, 4),
        ("VENDEUR", "VENDEUR", "canonical", False, 1),
        ("VERVEINE", "VERVEINE", "canonical", False, 9),
    }


def test_short_names_are_merged_only_if_substances_match(spark, tmp_path):
    # Synthetic holders, one of them deliberately misspelt.
    holder_substances = (
        [("SOLVANEX", "a")] * 200
        + [("SOLVANX", "a")]
        + [("ABC", "b")] * 50
        + [("ABD", "c")]
    )
    data_dir = write_tables(
        tmp_path,
        specialites=[
            {"cis": str(i), "titulaire": holder}
            for i, (holder, _) in enumerate(holder_substances)
        ],
        compositions=[
            {"cis": str(i), "code_substance": code, "nature_composant": "SA"}
            for i, (_, code) in enumerate(holder_substances)
        ],
    )
    companies = dict(
        rows(
            learning.resolve_holder_companies(spark, data_dir).select(
                "titulaire", "company"
            )
        )
    )
    assert companies == {
        "SOLVANEX": "SOLVANEX",
        "SOLVANX": "SOLVANEX",
        "ABC": "ABC",
        "ABD": "ABD",
    }


def test_every_stored_holder_resolves_to_a_company(spark, awkward_dir):
    resolved = learning.resolve_holder_companies(spark, awkward_dir).collect()
    stored_holders = {
        product["titulaire"] for product in read_rows(awkward_dir, "specialites")
    }
    assert {row.titulaire for row in resolved} >= {
        name for name in stored_holders if name and name.strip(" ")
    }
    assert set(Counter((row.titulaire, row.member) for row in resolved).values()) == {1}
    assert all(row.company and row.evidence for row in resolved)
