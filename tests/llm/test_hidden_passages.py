"""Tests for near-duplicate recall when earlier, less similar texts could mask the source.

All texts are synthetic.
"""

from itertools import combinations
from random import Random

from flightmart.llm.passages import near_duplicate_passages
from tests.llm.samples import documents, words


def get_flagged_doc_ids(spark, texts):
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    return {row.doc_id for row in near_duplicate_passages(docs_df).collect()}


def find_near_duplicates_brute_force(texts):
    """Return the indices of 50-word texts with Jaccard similarity >= 0.8 to an earlier text."""
    shingle_sets = [
        {" ".join(text[n : n + 5]).lower() for n in range(46)} for text in texts
    ]
    return {
        i
        for i, shingles in enumerate(shingle_sets)
        if any(
            9 * len(shingles & prev) >= 4 * (len(shingles) + len(prev))
            for prev in shingle_sets[:i]
        )
    }


def generate_templated_texts(count):
    """Generate texts from a 50-word template whose five slots each take one of ten values."""
    rng, template = Random(0), words(0, 50)
    return [
        [
            f"value{rng.randrange(10)}" if n % 10 == 5 else word
            for n, word in enumerate(template)
        ]
        for _ in range(count)
    ]


def test_finds_duplicates_among_many_templated_texts(spark):
    texts = generate_templated_texts(1500)
    texts += [[word.upper() for word in text] for text in texts[-100:]] + texts[
        -200:-100
    ]
    assert (
        get_flagged_doc_ids(spark, texts)
        == find_near_duplicates_brute_force(texts)
        >= set(range(1500, 1700))
    )


def test_finds_duplicates_despite_earlier_partial_overlaps(spark):
    passages = [words(seed, 52) for seed in range(5)]
    distractors = []
    for passage in passages:
        lines = [passage[n : n + 12] for n in range(0, 48, 8)]
        for first_line, second_line in [*combinations(lines, 2)] * 8:
            padding = [f"filler{len(distractors)}"] * 50
            distractors.append(padding + first_line + second_line + padding)
    targets = passages + [[word.upper() for word in passage] for passage in passages]
    assert get_flagged_doc_ids(spark, distractors + targets) == set(
        range(len(distractors) + 5, len(distractors) + 10)
    )


def generate_edit_chains(count, edit_positions):
    """Generate 50-word texts, each followed by copies with cumulative single-word edits."""
    texts = []
    for seed in range(count):
        texts.append(words(seed, 50))
        for position in edit_positions:
            texts.append([*texts[-1][:position], "changed", *texts[-1][position + 1 :]])
    return texts


def test_finds_chained_near_duplicates(spark):
    texts = generate_edit_chains(300, [15, 35])
    found = get_flagged_doc_ids(spark, texts)
    expected = find_near_duplicates_brute_force(texts)
    chain_end_ids = {doc_id for doc_id in expected if doc_id % 3 == 2}
    assert found <= expected
    assert len(found & chain_end_ids) >= 0.95 * len(chain_end_ids) > 0
