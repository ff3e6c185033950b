"""Tests for byte-pair encoding and decoding, using the `tokenizers` library as the reference."""

import json
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from flightmart.llm import bpe, jobs
from flightmart.llm.merges import Merges
from flightmart.sources.literals import create_literal_df
from tests.builders import get_physical_plan
from tests.comparison import assert_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, with_conflicting_columns

TEXT_FRAGMENTS = [*" \n\t\xa0 \x85\x1caAéΣİ1<!'中😀\0́՘", *",.-"]
TEXT_FRAGMENTS += ["the", " word", "'s", "</w>", "<|endoftext|>"]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer_file(request, tokenizer_dir):
    return tokenizer_dir / request.param


def compute_reference_round_trips(tokenizer_file, texts):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        (
            np.array(enc.ids, "<u4").tobytes(),
            tokenizer.decode(enc.ids, skip_special_tokens=False),
        )
        for enc in encodings
    ]


def test_codec_matches_reference_on_random_edge_case_text(tokenizer_file):
    rng = Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 14))) for _ in range(5000)
    ]
    texts += ["".join(rng.choices("aeinrst", k=size)) for size in range(40, 60)]
    codec = bpe.Codec(tokenizer_file.read_text())
    ids = codec.encode(pa.array(texts))
    assert list(
        zip(ids.to_pylist(), codec.decode(ids))
    ) == compute_reference_round_trips(tokenizer_file, texts)


def test_splits_words_at_unmergeable_byte_pairs(tokenizer_file, monkeypatch):
    codec = bpe.Codec(tokenizer_file.read_text())
    offsets = []
    original_apply = Merges.apply
    monkeypatch.setattr(
        Merges, "apply", lambda *args: offsets.extend(args[2]) or original_apply(*args)
    )
    word = "hello中world"
    assert not codec.joinable[ord("o"), word.encode()[5]]
    assert codec.encode(pa.array([word])).to_pylist() == [
        compute_reference_round_trips(tokenizer_file, [word])[0][0]
    ]
    assert offsets == [0, 5, 8, 13]


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark, tokenizer_file):
    texts = EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[:5]
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts])
    )
    result_df = bpe.decode(bpe.encode(docs_df, tokenizer_file), tokenizer_file)
    assert result_df.columns == docs_df.columns
    assert "Exchange" not in get_physical_plan(result_df)
    assert_rows(
        result_df.select("ids", "decoded"),
        compute_reference_round_trips(tokenizer_file, texts),
    )
    assert bpe.encode(documents(spark, {}), tokenizer_file).isEmpty()


def test_null_and_unknown_ids_decode_to_empty_string(spark, tokenizer_file):
    ((valid_ids, text),) = compute_reference_round_trips(tokenizer_file, ["two words"])
    ids_df = create_literal_df(
        spark, [(None,), (b"\xff" * 4 + valid_ids,)], "ids binary"
    )
    assert_rows(bpe.decode(ids_df, tokenizer_file).select("decoded"), [("",), (text,)])


def test_rejects_tokenizer_with_unsupported_normalizer(spark, tokenizer_file, tmp_path):
    spec = json.loads(tokenizer_file.read_text()) | {"normalizer": {"type": "Strip"}}
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="not a plain"):
        bpe.encode(documents(spark, {}), str(tmp_path / "other.json"))


def test_round_trip_job_matches_reference(
    spark, sample_dir, sample_texts, tokenizer_dir
):
    round_trips = compute_reference_round_trips(
        tokenizer_dir / "word_bpe_49k.json", sample_texts.values()
    )
    expected = [
        (
            doc_id,
            len(ids) // 4,
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, (ids, text) in zip(sample_texts, round_trips)
    ]
    assert_rows(jobs.token_round_trip(spark, sample_dir), expected)
