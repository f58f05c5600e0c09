"""Test fuzzy matching and context-aware toxicity scoring. All insults and example sentences are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm.fuzzy_lexicon import FuzzyLexicon, allowed_edits
from shelfrank.llm.queries import TOXICITY_THRESHOLD
from shelfrank.llm.toxicity import fit_toxicity_model
from tests.llm.support import documents, edit_distance, random_text
from tests.support import collect_sorted

TERMS = st.builds(
    str.__add__, st.text("abc", min_size=1, max_size=9), st.sampled_from(["", "*"])
)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(TERMS, max_size=8),
    st.lists(st.text("abc", min_size=1, max_size=11), max_size=8),
)
def test_automaton_matches_edit_distance_reference(terms, words):
    def count_edits(word: str, term: str) -> int:
        ends = range(1, len(word) + 1) if term.endswith("*") else [len(word)]
        return min(
            edit_distance(word[1:end], term[1:].removesuffix("*")) for end in ends
        )

    lexicon = FuzzyLexicon(terms)
    for word in words:
        candidates = [
            (term, count_edits(word, term)) for term in terms if term[0] == word[0]
        ]
        matches = [
            (term, distance)
            for term, distance in candidates
            if distance <= allowed_edits(term)
        ]
        assert lexicon.match(word) == min(
            matches, key=lambda hit: (hit[1], -len(hit[0]), hit[0]), default=None
        )


@pytest.fixture(scope="module")
def model(spark):
    insults = [
        "numbskull",
        "dunce",
        *(f"grubl{suffix}" for suffix in "abcdefghijklmnopqrstuvwxyz"),
    ]
    texts = [
        (
            1,
            f"{random_text(n, 9)} {insults[n % 2]} {random_text(n + 100, 9)} {insults[2 + n % 26]}",
        )
        for n in range(40)
    ]
    texts += [(1, "a much copied dunce with a rarity in it")] * 200
    texts += [(0, f"{random_text(n, 40)} dance") for n in range(200, 400)]
    training_df = spark.createDataFrame(
        [(label, text.encode()) for label, text in texts], "label int, text binary"
    )
    return fit_toxicity_model(training_df, known_terms=["Nitwit"])


def test_lexicon_learns_toxic_words_and_stems_and_ignores_duplicate_texts(model):
    assert set(model.evidence) == {"numbskull", "dunce", "grubl*", "nitwit"}


def test_flags_misspelled_insults_but_not_quotations(spark, model):
    cases = [
        ("what a NUMBSKULL!!", True),
        ("what a numskull", True),
        ("you numskul", True),
        ("what a n1tw1t", True),
        ("such grublings", True),
        ('"fine" dunce "fine"', True),
        ("a dance for two", False),
        ('the sign read "go home, dunce" in red', False),
        ("> you dunce\nthat was unkind", False),
        ("they called me a dunce", False),
        ("", False),
    ]
    scores = model.score(
        documents(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)])
    )
    assert [
        (cases[doc_id][0], score >= TOXICITY_THRESHOLD)
        for doc_id, score, _ in collect_sorted(scores)
    ] == cases
