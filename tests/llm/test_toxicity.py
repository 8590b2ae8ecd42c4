"""Tests for the clause-level toxicity grammar and the learned lexicon. All abusive sentences are synthetic."""

import itertools
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from officine.llm import queries, toxic_grammar
from officine.llm.toxic_grammar import GRAMMAR, Symbol
from officine.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from officine.llm.transducers import TransducerCascade
from officine.sources.tables import create_literal_table
from tests.helpers import read_rows, rows
from tests.llm.helpers import make_corpus, generate_text, with_clashing_columns


def score(text, insults=None):
    return ToxicityModel(insults).score(pa.array([text]))[0][0]


def test_composed_transducer_matches_sequential_application():
    names = ("INSULT", "THREAT", "TARGET", "NEGATION", "REPORTED_SPEECH")
    transducers = [
        TransducerCascade([getattr(toxic_grammar, name)], len(Symbol)) for name in names
    ]
    for clause in itertools.product(Symbol, repeat=4):
        symbols, weights = clause, [0.0] * 4
        for transducer in transducers:
            symbols, deltas = zip(*transducer.run(symbols))
            weights = [weight + delta for weight, delta in zip(weights, deltas)]
        assert list(GRAMMAR.run(clause)) == list(zip(symbols, weights))


@pytest.mark.parametrize(
    ("abuse", "harmless"),
    [
        ("You are an IDIOT!", "You are not an idiot."),
        ("It is not fair. You idiot", "You aren’t stupid"),
        ("You are not clever but stupid", "You are never stupid"),
        ("You are trash", "Take out the trash"),
        ("I will kill you.", "Kill the process."),
        ("I'm gonna hurt you", "I will never hurt you"),
        ('He said "hello." You moron', 'He said, "you moron"'),
        ("As I said, you are a loser", "She wrote that you are a loser"),
        ("Tu es un connard…", "Il a dit « tu es un connard »"),
        ("Ich werde dich töten", "Du bist kein Idiot"),
    ],
)
def test_score_depends_on_clause_context(abuse, harmless):
    assert score(abuse) >= queries.TOXICITY_THRESHOLD > score(harmless)


def test_negation_and_reported_speech_override_learned_insults():
    scores = [
        score(text, {"blorp": 0.9})
        for text in ("a blorp", "you are not a blorp", 'they called you "blorp"')
    ]
    assert scores[0] >= queries.TOXICITY_THRESHOLD > max(scores[1:])


def test_training_learns_insults_without_overfitting_to_near_duplicates(spark):
    slang = ["blorp", "snarv", "gwuk", "zibbet"]
    examples = [(generate_text(n, 30) + " take out the trash", 0) for n in range(200)]
    examples += [(f"{n} {slang[n % 4]} {slang[n % 3]}", 1) for n in range(60)]
    examples += [
        (f"{generate_text(999, 300)} {n} blorp snarv", 1) for n in range(40)
    ] + [(None, 1), ("blorp", None)]
    model = train_toxicity(
        with_clashing_columns(
            create_literal_table(spark, examples, "text string, toxic int")
        )
    )
    assert {
        word for word, probability in model.insults.items() if probability > 0.5
    } == set(slang)
    assert model.insults["trash"] < 0.01


def test_handles_edge_case_rows(spark):
    model = train_toxicity(create_literal_table(spark, [], "text string, toxic int"))
    texts = [
        None,
        "",
        "you fool. you jerk.",
        "you fool. you jerk.",
        "Nice day. " * 300_000 + "You Moron",
        "not",
    ]
    scored_df = score_toxicity(
        with_clashing_columns(make_corpus(spark, [*texts, "you fool"], [None] * 7)),
        model,
    )
    assert rows(
        scored_df.selectExpr("round(score, 1)", "n_clauses", "worst_clause")
    ) == [
        *[(0, 0, None)] * 2,
        *[(0.9, 2, "you fool.")] * 2,
        (0.7, 1, "you moron"),
        (0, 0, None),
        (0.7, 1, "you fool"),
    ]
    assert rows(score_toxicity(make_corpus(spark, []), model)) == []


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, large_sample_dir, tmp_path
):
    labels = read_rows(large_sample_dir, "labels")
    ground_truth = {
        row["doc_id"]: row["toxic"]
        for row in labels
        if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    }
    flipped_labels = [
        row | {"toxic": 1 - row["toxic"]} if row["doc_id"] in ground_truth else row
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{large_sample_dir}/documents.parquet")
    result = (
        queries.document_toxicity(spark, str(tmp_path)).filter("held_out").collect()
    )
    flagged_ids = {
        row.doc_id for row in result if row.predicted and row.doc_id in ground_truth
    }
    toxic_ids = {doc_id for doc_id, label in ground_truth.items() if label}
    assert len(flagged_ids & toxic_ids) > 0.85 * max(len(flagged_ids), len(toxic_ids))
