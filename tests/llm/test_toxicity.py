"""All insults and threats in this module are synthetic test data and target no one."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tablewright.llm.clause_grammar import (
    ENGLISH_WORDS,
    ClauseWeights,
    Symbol,
    Transducer,
)
from tablewright.llm.toxicity import ToxicityModel, train_toxicity_model
from tests.llm.texts import (
    edited,
    make_edge_case_rows,
    random_words,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, label int"

CLAUSE_WEIGHTS = {
    "What an idiot.": [1],
    "You are an idiot.": [2],
    "YOU’RE SUCH AN IDIOT": [2.5],
    "You are not an idiot.": [0.1],
    "She said you are an idiot. You are a moron!": [0.2, 2],
    'He wrote: "You idiot. I will kill you." What a jerk': [0.2, 0.4, 1],
    "I said you are an idiot.": [2],
    "I was called an idiot.": [0.1],
    "They claimed I said you are an idiot.": [0.2],
    "I am going to kill you.": [4],
    "I told you I will kill you.": [4],
    "I will never hurt you.": [0.2],
    "Kill yourself": [4],
    "Some advice\nKill yourself": [4],
    "I will kill\nyou.": [4],
    "Nothing to kill\n\nYou may go.": [],
    "I will find and kill you.": [4],
    "We will track you down and then shoot you.": [4],
    "I will never find and kill you.": [0.2],
    "I do not care and will find and kill you.": [4],
    "Those shoes pinch and hurt you.": [],
    "I just said you are an idiot.": [2],
    "She just said you are an idiot.": [0.2],
    "You are not\nan idiot.": [0.1],
    "Not today, you pathetic loser": [4],
    "It is not stupid but you are worthless": [0.05, 2],
    "I will kill the process. Those shoes hurt you. It takes skill.": [],
}


def test_clause_weights_account_for_target_negation_and_reported_speech(corpus):
    model, text_col = ToxicityModel(), F.col("text")
    docs_df = corpus(list(enumerate(CLAUSE_WEIGHTS)))
    rows = docs_df.select(
        text_col, model.clauses(text_col)["weight"], model.score(text_col)
    ).collect()
    assert {text: pytest.approx(weights) for text, weights, _ in rows} == CLAUSE_WEIGHTS
    assert all((score >= 0.3) == (sum(weights) >= 1) for _, weights, score in rows)


def test_clause_offsets_index_original_text_in_long_documents(corpus):
    text = "İstanbul \U0001f600\n" + "Fine words. " * 50_000 + "\nWell. You idiot! Bye"
    (clauses,) = (
        corpus([(1, text)]).select(ToxicityModel().clauses(F.col("text"))).first()
    )
    assert [text[start:end] for start, end, _ in clauses] == ["You idiot!"]


def test_composed_transducer_matches_sequential_application():
    weights, rng = ClauseWeights(), random.Random(1)
    first = Transducer.of("opening", weights._threat)
    second = Transducer.of("affirmed", weights._negation)
    symbols = rng.choices(list(Symbol), k=20_000)
    intermediate = list(first.run(symbols))
    sequential = zip(intermediate, second.run(symbol for symbol, _ in intermediate))
    assert list(first.then(second).run(symbols)) == [
        (output, w1 * w2) for (_, w1), (output, w2) in sequential
    ]


def test_scores_match_token_by_token_reference_implementation(corpus):
    weights, rng = ClauseWeights(), random.Random(2)
    transitions = (
        weights._insult,
        weights._threat,
        weights._target,
        weights._negation,
        weights._reported_speech,
    )
    lexicon = {
        word: (symbol, 1)
        for symbol, words in ENGLISH_WORDS.items()
        for word in words.split(" ")[:3]
    }
    lexicon |= {word: (Symbol.WORD, 1) for word in ("skill", "tea", "zgru")} | {
        "zgrubby": (Symbol.INSULT, 0.5)
    }
    documents = [
        [
            rng.choices(list(lexicon), k=rng.randrange(12))
            for _ in range(rng.randrange(5))
        ]
        for _ in range(1_500)
    ]

    def sum_attack_weights(paragraph: list[str]) -> float:
        states = [False, "opening", "unaimed", "affirmed", "own"]
        total = 0
        for symbol, weight in map(lexicon.get, paragraph):
            for index, transition in enumerate(transitions):
                states[index], symbol, factor = transition(states[index], symbol)
                weight *= factor
            total += weight * (symbol == Symbol.ATTACK)
        return total

    rows = [
        (doc_id, " \n\n ".join(map(" ".join, paragraphs)))
        for doc_id, paragraphs in enumerate(documents)
    ]
    scores = dict(
        corpus(rows)
        .select("doc_id", ToxicityModel(insults={"zgrub*": 0.5}).score(F.col("text")))
        .collect()
    )
    for (doc_id, text), paragraphs in zip(rows, documents):
        total = sum(map(sum_attack_weights, paragraphs))
        logit = (
            -4 + 3 * math.log1p(total) + math.log1p(total * 1000 / max(len(text), 200))
        )
        assert scores[doc_id] == pytest.approx(1 / (1 + math.exp(-logit)))


def test_training_learns_new_insult_stems_and_ignores_near_duplicates(corpus, frame):
    def generate_words(doc_id: int) -> list[str]:
        return random_words(doc_id, 60) + [
            f"zgrub{word}" for word in random_words(-doc_id - 1_000, 3)
        ] * (doc_id % 8 == 0)

    toxic_doc = [*generate_words(8_000), "weather"]
    rows = [(doc_id, " ".join(generate_words(doc_id))) for doc_id in range(800)]
    rows += [
        (doc_id, " ".join(edited(toxic_doc[:60], 1, doc_id) + toxic_doc[60:]))
        for doc_id in range(1_000, 1_100)
    ]
    labels = [
        (doc_id, int(doc_id % 8 == 0 or doc_id >= 1_000))
        for doc_id, _ in rows
        if not 400 <= doc_id < 800
    ]
    docs_df = with_conflicting_columns(
        corpus([*rows, (2_000, "weather weather"), *make_edge_case_rows()])
    )
    model = train_toxicity_model(
        docs_df,
        frame(LABELS_SCHEMA, [*labels, (9000, 0), (9004, 0), (9005, None), (None, 1)]),
    )

    assert set(model.insults) == {"zgrub*"}
    scores = docs_df.select("doc_id", model.score(F.col("text"))).collect()
    assert len(scores) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    assert {doc_id for doc_id, score in scores if score >= 0.3} == {
        *range(0, 800, 8),
        *range(1_000, 1_100),
    }


def test_training_on_empty_input_returns_default_model(corpus, frame):
    model = train_toxicity_model(corpus([]), frame(LABELS_SCHEMA, []))
    assert model == ToxicityModel()
    assert corpus([]).select(model.score(F.col("text"))).collect() == []
